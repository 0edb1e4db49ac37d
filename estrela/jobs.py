"""Published queries: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables named after their contents (``award_bronze.parquet``,
``award_updates.parquet``, ``portal_packages.parquet`` ...). Queries that publish warehouse tables
write them to the session catalogue first and return the table as read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.operators import profile, sketches
from estrela.operators.dates import date_spine
from estrela.operators.dedup import keep_first
from estrela.plans import anomalies, extraction, incremental, landed_tables, matching, models, reports, updates, versions, warehouse
from estrela.sources import files, portal
from estrela.streaming import feeds
from estrela.session import checkpoint_root, read_table, storage_root
from estrela.sinks import csv_text
from estrela.sinks.tables import ensure_layers, refresh_table, register_external


def _awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "award_bronze")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.silver_awards(_awards(spark, tables_dir))


def _publish(spark: SparkSession, df: DataFrame, layer: str, table: str) -> DataFrame:
    ensure_layers(spark, [layer])
    refresh_table(df, layer, table)
    return spark.table(f"{layer}.{table}")


# Warehouse models -------------------------------------------------------------------------------

def load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed award text as the bronze table: '' and 'null' become null, nothing typed."""
    return _publish(spark, models.load_bronze(_awards(spark, tables_dir)), *warehouse.BRONZE)


def raw_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed award table published as bronze (no copy) and the raw view over it."""
    ensure_layers(spark, ["bronze", "raw"])
    register_external(spark, *warehouse.BRONZE, f"{tables_dir.rstrip('/')}/award_bronze.parquet")
    return warehouse.publish_raw_view(spark)


def silver_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and renamed award table; fails on the first value that does not cast."""
    return _publish(spark, _silver(spark, tables_dir), *warehouse.SILVER)


def fact_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, models.fact_awards(_silver(spark, tables_dir)), *warehouse.GOLD_FACT)


def dim_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, models.dim_holders(_silver(spark, tables_dir)), *warehouse.GOLD_HOLDERS)


def dim_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, models.dim_institutions(_silver(spark, tables_dir)), *warehouse.GOLD_INSTITUTIONS)


def dim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, models.dim_calendar(_silver(spark, tables_dir)), *warehouse.GOLD_CALENDAR)


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every layer from the landed awards; rows written per table."""
    return warehouse.build_warehouse_report(spark, _awards(spark, tables_dir))


def refresh_gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild only gold from the silver table.

    Silver is first published from the landed awards, so the gold refresh starts from a known silver
    table; the refresh itself only reads silver.
    """
    silver_awards(spark, tables_dir)
    return warehouse.refresh_gold_report(spark)


def refresh_silver_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild only silver from the raw view.

    Bronze and the view over it are first published from the landed awards; the refresh itself only
    reads the view.
    """
    raw_awards(spark, tables_dir)
    return warehouse.refresh_silver_report(spark)


def publish_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse, then list each published object with its kind and column count."""
    warehouse.build_warehouse(spark, _awards(spark, tables_dir))
    return warehouse.published_objects(spark)


def warehouse_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse, then fingerprint every table as published; an audit table keeps the comparison."""
    landed = _awards(spark, tables_dir)
    warehouse.build_warehouse(spark, landed)
    return warehouse.fingerprint_warehouse(spark, landed).select("layer", "table_name", "rows", "fingerprint")


def award_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.award_star(_silver(spark, tables_dir))


# Reports ----------------------------------------------------------------------------------------

def _fact_inst(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return models.fact_with_institution(_silver(spark, tables_dir), extra)


def _dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.award_dates(_awards(spark, tables_dir))


def amount_by_year_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_by_year_institution(_fact_inst(spark, tables_dir))


def top_institutions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_institutions_by_year(_fact_inst(spark, tables_dir))


def year_over_year_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_over_year_amount(_fact_inst(spark, tables_dir))


def cumulative_amount_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cumulative_amount_by_institution(_fact_inst(spark, tables_dir))


def approx_distinct_holders_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_holders_by_institution(_fact_inst(spark, tables_dir, ("bolsista",)))


def awards_by_bimester(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.awards_by_bimester(models.fact_awards(_silver(spark, tables_dir)))


def monthly_release_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_release_totals(models.fact_awards(_silver(spark, tables_dir)))


def release_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.release_gap_days(_dates(spark, tables_dir))


def date_bounds_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.date_bounds_awards(_dates(spark, tables_dir))


def date_spine_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_spine(_dates(spark, tables_dir), "data", "data")


def first_release_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.first_release_cohorts(_silver(spark, tables_dir))


def calendar_for_update_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.calendar_for_days(read_table(spark, tables_dir, "award_updates"), "received_at")


def amount_percentiles_by_programme(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_percentiles_by_programme(_silver(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles(_silver(spark, tables_dir))


def award_amount_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.award_amount_conflicts(_silver(spark, tables_dir))


def holder_award_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holder_award_counts(_silver(spark, tables_dir))


def holder_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holder_spelling_variants(_awards(spark, tables_dir))


def holders_across_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holders_across_institutions(_silver(spark, tables_dir))


def holders_per_programme(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holders_per_programme(_silver(spark, tables_dir))


def institution_canonical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.institution_canonical_names(_awards(spark, tables_dir))


def title_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.title_case_names(_awards(spark, tables_dir))


def duplicate_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_source_rows(_awards(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.column_null_profile(_awards(spark, tables_dir))


def star_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = _silver(spark, tables_dir)
    return reports.star_integrity_report(
        models.fact_awards(silver), models.dim_holders(silver), models.dim_institutions(silver),
        models.dim_calendar(silver),
    )


# Update feed ------------------------------------------------------------------------------------

def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "award_updates")


def dedup_update_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.dedup_deliveries(_updates(spark, tables_dir))


def quarantine_bad_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid updates, also written to the quarantine table."""
    return _publish(spark, updates.quarantine(_updates(spark, tables_dir)), updates.OPS_LAYER,
                    updates.QUARANTINE_TABLE)


def conform_lenient_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.conform_lenient(_updates(spark, tables_dir))


def late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.late_updates(_updates(spark, tables_dir))


def upsert_silver_from_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver from the landed awards, then merge the update feed into it."""
    silver_awards(spark, tables_dir)
    updates.reset_ledger(spark)
    updates.merge_into_silver(spark, _updates(spark, tables_dir))
    return spark.table(".".join(warehouse.SILVER))


def incremental_warehouse_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every layer from the landed awards, then bring silver and gold up to date with the feed in place."""
    refresh_gold_layer(spark, tables_dir)
    updates.reset_ledger(spark)
    return incremental.update_warehouse(spark, _updates(spark, tables_dir))


def holders_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holder dimension rebuilt on the merged silver table and published as gold."""
    merged = upsert_silver_from_updates(spark, tables_dir)
    return _publish(spark, models.dim_holders(merged), *warehouse.GOLD_HOLDERS)


def silver_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver rows before and after each update that the feed's merge applies, written as a table."""
    changes = updates.silver_changes(_silver(spark, tables_dir), updates.latest_valid(_updates(spark, tables_dir)))
    return _publish(spark, changes, updates.OPS_LAYER, "silver_change_log")


def daily_silver_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver with the days from and until which each row held; rows, removed and added of every day's version."""
    feed = _updates(spark, tables_dir)
    quarantine_bad_updates(spark, tables_dir)
    kept = _publish(spark, versions.silver_versions(_silver(spark, tables_dir), feed), *versions.VERSIONS)
    return versions.daily_changes(kept, feed)


def totals_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly award totals as they were known at the end of each month, before later corrections."""
    return updates.totals_as_known(_silver(spark, tables_dir), _updates(spark, tables_dir))


def institution_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    institutions = models.dim_institutions(_silver(spark, tables_dir))
    return updates.institution_history(institutions, _updates(spark, tables_dir))


# Portal catalogue and record pages --------------------------------------------------------------

def _packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portal_packages")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "datastore_pages")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _slugged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.slug_resources(portal.resource_catalog(_packages(spark, tables_dir)))


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.route_resources(_slugged(spark, tables_dir), _pages(spark, tables_dir))


CATALOG_COLUMNS = ["package_id", "position", "resource_id", "name", "url", "format", "encoding", "datastore_active"]


def resource_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources of the successful package responses; failed responses go to an error table."""
    packages = _packages(spark, tables_dir)
    ensure_layers(spark, [updates.OPS_LAYER])
    refresh_table(portal.failed_packages(packages), updates.OPS_LAYER, "portal_package_errors")
    return portal.resource_catalog(packages).select(*CATALOG_COLUMNS)


def slug_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _slugged(spark, tables_dir).select("package_id", "position", "resource_id", "slug")


def resolve_slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.resolve_slug_collisions(_slugged(spark, tables_dir))


def route_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed(spark, tables_dir).select("package_id", "position", "resource_id", "slug", "records", "route")


def paged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of datastore-routed resources, landed once as a table and read back from it."""
    records = portal.datastore_records(_routed(spark, tables_dir), _pages(spark, tables_dir))
    return _publish(spark, records, "landing", "datastore_records")


def records_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records as (resource, row, column, value); the parsed records are stored once, since both the
    union of keys and the rows read them and parsing page bodies is the costly step."""
    checkpoint_root(spark)
    records = portal.datastore_records(_routed(spark, tables_dir), _pages(spark, tables_dir)).checkpoint()
    return portal.records_to_text(records)


def page_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.page_integrity(_pages(spark, tables_dir))


# Downloaded files -------------------------------------------------------------------------------

def classify_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.classify_payloads(_files(spark, tables_dir))


def decode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.decode_text(_files(spark, tables_dir))


def detect_delimiters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.detect_delimiters(files.decode_text(_files(spark, tables_dir)))


def read_csv_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_csv_text(files.decode_text(_files(spark, tables_dir)))


def csv_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.csv_bad_lines(files.decode_text(_files(spark, tables_dir)))


def read_json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_json_text(_files(spark, tables_dir))


def quarantine_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads that cannot land, also written to an error table."""
    return _publish(spark, files.quarantine_bad_files(_files(spark, tables_dir)), updates.OPS_LAYER,
                    "landed_file_errors")


# Landing, profiling and sketches ----------------------------------------------------------------

AWARDS_SLUG = "bolsas-de-cotas-concedidas"


def _landing_root(spark: SparkSession) -> str:
    return f"{storage_root(spark)}/estrela/landed"


def write_csv_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed award table written as the UTF-8 CSV of its slug; one row with the rows written."""
    rows = csv_text.write_csv_text(_awards(spark, tables_dir), _landing_root(spark), AWARDS_SLUG)
    return spark.createDataFrame([(AWARDS_SLUG, rows)], "slug string, rows bigint")


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.infer_column_types(_awards(spark, tables_dir), models.AWARD_TEXT_COLUMNS)


def heavy_hitter_award_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitters(_awards(spark, tables_dir), "idbolsa")


def fetch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest download of each file-routed resource, its bytes stored under the resource's slug."""
    routed = keep_first(_routed(spark, tables_dir), ["resource_id"], portal.processed_last()).where(F.col("route") == "file")
    chosen = files.latest_downloads(routed, _files(spark, tables_dir))
    stored = chosen.where(F.col("file_id").isNotNull()).select(
        "slug", "resource_id", "file_id", "http_status", "content_type",
        F.length("content").cast("bigint").alias("bytes"), "content",
    )
    folder = f"{_landing_root(spark)}/files"
    stored.write.mode("overwrite").partitionBy("slug").parquet(folder)
    # The report is read back from the stored files without their bytes, so the downloads are
    # shuffled and read once.
    landed = spark.read.schema(
        "resource_id string, file_id bigint, http_status int, content_type string, bytes bigint, slug string"
    ).parquet(folder).drop("slug")
    return routed.select("resource_id", "slug").join(landed, "resource_id", "left")


def holder_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holder_identity_clusters(_silver(spark, tables_dir))


# Streams ----------------------------------------------------------------------------------------

def _schema_of(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def daily_update_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.daily_update_counts_stream(spark, tables_dir, "award_updates.parquet",
                                            _schema_of(spark, tables_dir, "award_updates"))


def stream_updates_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.stream_updates_to_silver(spark, tables_dir, "award_updates.parquet",
                                          _schema_of(spark, tables_dir, "award_updates"),
                                          _silver(spark, tables_dir))


def stream_updates_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver and gold from the landed awards, follow the update feed, and join the gold tables as they are then."""
    refresh_gold_layer(spark, tables_dir)
    updates.reset_ledger(spark)
    feeds.stream_updates_to_gold(spark, tables_dir, "award_updates.parquet",
                                 _schema_of(spark, tables_dir, "award_updates"), build=uuid.uuid4().hex)
    gold = [spark.table(".".join(t)) for t in (warehouse.GOLD_FACT, warehouse.GOLD_INSTITUTIONS, warehouse.GOLD_HOLDERS)]
    return models.join_star(*gold)


def stream_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.stream_page_ingest(spark, tables_dir, "datastore_pages.parquet",
                                    _schema_of(spark, tables_dir, "datastore_pages"))


# Extraction runs --------------------------------------------------------------------------------

def resume_paged_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land datastore records page batch by page batch, resuming after the last landed batch."""
    home = extraction.extract_home(spark, "paged", tables_dir.rstrip("/"))
    log = extraction.land_pages(_routed(spark, tables_dir), _pages(spark, tables_dir), home)
    return extraction.landed_records(log)


def extract_portal_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every winning portal resource as the CSV of its slug; failures go to an error table."""
    return landed_tables.extract_portal_resources(
        _packages(spark, tables_dir), _pages(spark, tables_dir), _files(spark, tables_dir),
        f"{_landing_root(spark)}/resources", errors_table=(updates.OPS_LAYER, "extraction_errors"),
    )


def _landed(spark: SparkSession, tables_dir: str) -> landed_tables.LandedTables:
    return landed_tables.land_tables(_packages(spark, tables_dir), _pages(spark, tables_dir), _files(spark, tables_dir))


def landed_data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of every portal table in source order, with its guessed type and number of filled values."""
    landed = _landed(spark, tables_dir)
    columns = landed.columns().checkpoint()
    landed_tables.write_tables(landed, columns, f"{_landing_root(spark)}/resources")
    return columns


def silver_from_portal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All award tables of the portal as one typed silver table, each row with its table's slug."""
    return landed_tables.silver_from_portal(spark, _landed(spark, tables_dir))


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run: extract all portal resources, then rebuild bronze, raw, silver and gold.

    Rows landed per slug and rows written per warehouse table, as (step, name, rows).
    """
    extracted = extract_portal_resources(spark, tables_dir).select(
        F.lit("extract").alias("step"), F.col("slug").alias("name"), "rows"
    )
    built = build_warehouse(spark, tables_dir).select(
        F.lit("warehouse").alias("step"), F.concat_ws(".", "layer", "table_name").alias("name"), "rows"
    )
    return extracted.unionByName(built)


# Learned models ---------------------------------------------------------------------------------

def amount_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust amount profiles per programme and institution, and each award row's unusualness."""
    silver = _silver(spark, tables_dir)
    return anomalies.score_amounts(silver, anomalies.fit_amount_profile(silver))


def holder_match_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder spelling of an award id scored against the id's canonical spelling."""
    compared = matching.compared_spellings(_awards(spark, tables_dir))
    return matching.score_compared(compared, matching.fit_on_spellings(compared))


def holder_match_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of names registered on one award, and whether one person used both."""
    pairs = matching.registered_pairs(read_table(spark, tables_dir, "holder_registrations"))
    return pairs.withColumnRenamed("id_bolsa", "idbolsa")


def holder_match_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holder matcher, learnt from the awards alone, measured on the registered pairs."""
    fitted = matching.fit_match_model(_awards(spark, tables_dir))
    return matching.match_quality(matching.registered_pairs(read_table(spark, tables_dir, "holder_registrations")), fitted)


def amount_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned amounts per real person, whose names the holders' register knows in all their spellings."""
    return matching.amount_by_person(_silver(spark, tables_dir), read_table(spark, tables_dir, "holder_registrations"))
