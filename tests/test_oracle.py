"""Each query against its reference SQL, at two data volumes."""

import os

import pytest

from estrela import jobs
from estrela.plans import sql
from tests.compare import assert_same, duck

# Query function and the reference SQL that states its result.
CASES = [
    (jobs.load_bronze, "load_bronze"),
    (jobs.raw_awards, "raw_awards"),
    (jobs.silver_awards, "silver_awards"),
    (jobs.fact_awards, "fact_awards"),
    (jobs.dim_holders, "dim_holders"),
    (jobs.dim_institutions, "dim_institutions"),
    (jobs.dim_calendar, "dim_calendar"),
    (jobs.award_star, "award_star"),
    (jobs.amount_by_year_institution, "amount_by_year_institution"),
    (jobs.top_institutions_by_year, "top_institutions_by_year"),
    (jobs.year_over_year_amount, "year_over_year_amount"),
    (jobs.cumulative_amount_by_institution, "cumulative_amount_by_institution"),
    (jobs.awards_by_bimester, "awards_by_bimester"),
    (jobs.monthly_release_totals, "monthly_release_totals"),
    (jobs.release_gap_days, "release_gap_days"),
    (jobs.date_bounds_awards, "date_bounds_awards"),
    (jobs.date_spine_awards, "date_spine_awards"),
    (jobs.first_release_cohorts, "first_release_cohorts"),
    (jobs.calendar_for_update_days, "calendar_for_update_days"),
    (jobs.amount_percentiles_by_programme, "amount_percentiles_by_programme"),
    (jobs.award_amount_conflicts, "award_amount_conflicts"),
    (jobs.holder_award_counts, "holder_award_counts"),
    (jobs.holder_spelling_variants, "holder_spelling_variants"),
    (jobs.holders_across_institutions, "holders_across_institutions"),
    (jobs.holders_per_programme, "holders_per_programme"),
    (jobs.institution_canonical_names, "institution_canonical_names"),
    (jobs.title_case_names, "title_case_names"),
    (jobs.duplicate_source_rows, "duplicate_source_rows"),
    (jobs.column_null_profile, "column_null_profile"),
    (jobs.star_integrity_report, "star_integrity_report"),
    (jobs.dedup_update_deliveries, "dedup_update_deliveries"),
    (jobs.quarantine_bad_updates, "quarantine_bad_updates"),
    (jobs.conform_lenient_updates, "conform_lenient_updates"),
    (jobs.upsert_silver_from_updates, "upsert_silver_from_updates"),
    (jobs.holders_after_updates, "holders_after_updates"),
    (jobs.late_update_report, "late_update_report"),
    (jobs.institution_history_scd2, "institution_history_scd2"),
    (jobs.classify_payloads, "classify_payloads"),
    (jobs.resource_catalog, "resource_catalog"),
    (jobs.slug_resources, "slug_resources"),
    (jobs.resolve_slug_collisions, "resolve_slug_collisions"),
    (jobs.route_resources, "route_resources"),
    (jobs.page_integrity_check, "page_integrity_check"),
    (jobs.fetch_files, "fetch_files"),
    (jobs.infer_column_types, "infer_column_types"),
    (jobs.write_csv_text, "write_csv_text"),
    (jobs.build_warehouse, "build_warehouse"),
    (jobs.refresh_gold_layer, "refresh_gold_layer"),
    (jobs.publish_layers, "publish_layers"),
    (jobs.refresh_silver_layer, "refresh_silver_layer"),
    (jobs.silver_change_log, "silver_change_log"),
    (jobs.totals_as_known, "totals_as_known"),
    (jobs.daily_update_counts_stream, "daily_update_counts_stream"),
    (jobs.stream_updates_to_silver, "stream_updates_to_silver"),
    (jobs.stream_updates_to_gold, "stream_updates_to_gold"),
    (jobs.daily_silver_versions, "daily_silver_versions"),
]


def test_history_in_small_pieces_matches_reference_sql(spark, sf01):
    """Cut the update ids into ranges of a few updates, so every id's history spans many pieces."""
    from estrela.plans import models, updates

    awards = spark.read.parquet(f"{sf01}/award_bronze.parquet")
    feed = spark.read.parquet(f"{sf01}/award_updates.parquet")
    got = updates.institution_history(models.dim_institutions(models.silver_awards(awards)), feed, bucket_rows=7)
    assert_same(got, duck(sf01), sql.load("institution_history_scd2"))


def test_percentiles_when_programmes_span_many_ranges(spark, sf01):
    """With many more ranges than programmes, each programme's running count is stitched across ranges."""
    from estrela.plans import models, reports

    silver = models.silver_awards(spark.read.parquet(f"{sf01}/award_bronze.parquet"))
    got = reports.amount_percentiles_by_programme(silver, ranges=64)
    assert_same(got, duck(sf01), sql.load("amount_percentiles_by_programme"))
