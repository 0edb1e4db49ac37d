"""Reports over the award warehouse.

Every report is a function of DataFrames (the landed text, silver, or the fact with its
institution) and is planned by Catalyst: grouping uses partial aggregation before the shuffle, so
a hot award id or institution costs one row per map task, and windows run only on data that is
already aggregated to a size bounded by the number of groups (years, months, institutions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions.calendar_labels import bimester_label, calendar_attributes, weekday_name, year_month
from estrela.functions.text import fold_name, title_case
from estrela.operators.dates import date_bounds, date_spine, month_spine
from estrela.operators.dedup import keep_first
from estrela.operators.joins import hot_keys_by_column, skew_safe_left_join
from estrela.operators.running import running_sum
from estrela.plans import models

AMOUNT = "valortotalprevisto"


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _blank(c: F.Column) -> F.Column:
    """Non-empty text made only of white space."""
    return c.rlike(r"(?U)^\s+$")


def _trim_ws(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# Aggregates by institution --------------------------------------------------------------------------

def amount_by_year_institution(fact_inst: DataFrame) -> DataFrame:
    """Rows, distinct award ids and planned total per (year, title-cased acronym); nulls group together."""
    return fact_inst.groupBy("ano", "sigla_instituicao").agg(
        F.count(F.lit(1)).alias("awards"),
        F.countDistinct("id_bolsa").alias("award_ids"),
        F.sum(AMOUNT).alias("total_amount"),
    )


def top_institutions_by_year(fact_inst: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` institutions with the largest planned total in each year (ties by acronym)."""
    totals = (
        fact_inst.where(F.col("ano").isNotNull() & F.col("sigla_instituicao").isNotNull())
        .groupBy("ano", "sigla_instituicao")
        .agg(_sum_or_zero(AMOUNT).alias("total_amount"))
    )
    w = Window.partitionBy("ano").orderBy(F.col("total_amount").desc(), F.col("sigla_instituicao").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("ano", F.col("rank").cast("int").alias("rank"), "sigla_instituicao", "total_amount")


def year_over_year_amount(fact_inst: DataFrame) -> DataFrame:
    """Each institution's yearly planned total next to its total for the previous calendar year."""
    totals = (
        fact_inst.where(F.col("ano").isNotNull())
        .groupBy("sigla_instituicao", "ano")
        .agg(_sum_or_zero(AMOUNT).alias("total_amount"))
    )
    w = Window.partitionBy("sigla_instituicao").orderBy("ano")
    prev_year = F.lag("ano").over(w)
    prev_total = F.lag("total_amount").over(w)
    previous = F.when(prev_year == F.col("ano") - 1, prev_total)
    return totals.select(
        "sigla_instituicao", "ano", "total_amount",
        previous.alias("previous_amount"),
        (F.col("total_amount") - previous).alias("change"),
    )


def cumulative_amount_by_institution(fact_inst: DataFrame) -> DataFrame:
    """Monthly planned totals per institution and their running sum, month by month."""
    monthly = (
        fact_inst.where(F.col("data_disponibilizacao").isNotNull())
        .groupBy("sigla_instituicao", year_month("data_disponibilizacao").alias("ano_mes"))
        .agg(_sum_or_zero(AMOUNT).alias("month_amount"))
    )
    w = Window.partitionBy("sigla_instituicao").orderBy("ano_mes").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "sigla_instituicao", "ano_mes", "month_amount", F.sum("month_amount").over(w).alias("running_amount")
    )


def approx_distinct_holders_by_institution(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw holder names per institution (relative error ``rsd``)."""
    name = F.when(F.col("raw_bolsista") != "", F.col("raw_bolsista"))
    return star.groupBy("sigla_instituicao").agg(
        F.approx_count_distinct(name, rsd).cast("bigint").alias("holders_estimate")
    )


# Calendar reports ------------------------------------------------------------------------------------

def awards_by_bimester(fact: DataFrame) -> DataFrame:
    """Rows and planned total per calendar year and two-month period of the availability date."""
    dated = fact.where(F.col("data_disponibilizacao").isNotNull())
    return dated.groupBy(
        F.year("data_disponibilizacao").alias("ano"), bimester_label("data_disponibilizacao").alias("bimestre")
    ).agg(F.count(F.lit(1)).alias("awards"), _sum_or_zero(AMOUNT).alias("total_amount"))


def monthly_release_totals(fact: DataFrame) -> DataFrame:
    """Rows and planned total per month from the first to the last month, empty months included."""
    dated = fact.where(F.col("data_disponibilizacao").isNotNull())
    monthly = dated.groupBy(F.trunc("data_disponibilizacao", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("awards"), F.sum(AMOUNT).alias("total_amount")
    )
    months = month_spine(dated, "data_disponibilizacao", "month")
    return months.join(monthly, "month", "left").select(
        year_month("month").alias("ano_mes"),
        F.coalesce("awards", F.lit(0)).cast("bigint").alias("awards"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )


def release_gap_days(dates: DataFrame, col: str = "data") -> DataFrame:
    """Days inside the date span on which no row is dated, with the weekday name."""
    present = dates.where(F.col(col).isNotNull()).select(F.col(col).alias("data")).distinct()
    spine = date_spine(dates, col, "data")
    return spine.join(present, "data", "left_anti").select("data", weekday_name("data").alias("nome_dia_semana"))


def first_release_cohorts(silver: DataFrame) -> DataFrame:
    """Award ids counted by the month of their first availability date, with all rows of those ids."""
    per_id = (
        silver.where(F.col("id_bolsa").isNotNull())
        .groupBy("id_bolsa")
        .agg(F.min("data_disponibilizacao").alias("first_date"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("first_date").isNotNull())
    )
    return per_id.groupBy(year_month("first_date").alias("ano_mes")).agg(
        F.count(F.lit(1)).alias("new_award_ids"), F.sum("rows").cast("bigint").alias("rows")
    )


def calendar_for_days(timestamps: DataFrame, col: str) -> DataFrame:
    """Calendar attributes of each distinct UTC calendar day of the timestamps in ``col``."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))
    days = timestamps.select(utc_day.alias("data")).distinct()
    return calendar_attributes(days, "data")


def date_bounds_awards(dates: DataFrame, col: str = "data") -> DataFrame:
    return date_bounds(dates, col)


# Amount reports --------------------------------------------------------------------------------------

# Nearest-rank percentiles reported per programme, as fractions (numerator, denominator).
PROGRAMME_PERCENTILES = {"p50": (1, 2), "p90": (9, 10)}


def _group_key(c: str) -> F.Column:
    """A non-null join key that keeps a null group apart from every value."""
    return F.concat(F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.lit("1")), F.coalesce(F.col(c), F.lit("")))


def _rank_needed(num: int, den: int, n: str = "n") -> F.Column:
    """ceil(num / den * n) in integer arithmetic."""
    return F.floor((F.col(n) * num + (den - 1)) / den)


def amount_percentiles_by_programme(silver: DataFrame, ranges: int | None = None) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of planned amounts per raw programme.

    Each distinct (programme, amount) gets its running count from ``running_sum``, which splits a
    large programme over several range partitions instead of sorting it in one task. The answer for
    rank r is the smallest amount whose running count reaches r, a partial-then-final aggregate.
    """
    values = silver.select(_group_key("programa").alias("g"), "programa", F.col(AMOUNT).alias("v"))
    groups = values.groupBy("g").agg(F.first("programa").alias("programa"), F.count("v").alias("n"))
    present = values.where(F.col("v").isNotNull()).select("g", "v", F.lit(1).alias("c"))
    ranked = running_sum(present, "g", "v", "c", out="cum", total="n", ranges=ranges)
    found = ranked.groupBy("g").agg(*[
        F.min(F.when(F.col("cum") >= _rank_needed(num, den), F.col("v"))).alias(name)
        for name, (num, den) in PROGRAMME_PERCENTILES.items()
    ])
    return groups.join(found, "g", "left").select(
        "programa",
        F.col("n").cast("bigint").alias("n"),
        *[F.when(F.col("n") > 0, F.col(n)).alias(n) for n in PROGRAMME_PERCENTILES],
    )


# Quantiles asked for over all planned amounts.
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(silver: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of planned amounts; rank error at most ``1 / accuracy`` of n.

    Each task builds a bounded sketch and the sketches are merged, so memory does not grow with rows.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = silver.agg(F.percentile_approx(AMOUNT, qs, accuracy).alias("values"))
    paired = sketch.select(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")).alias("pairs"))
    return paired.select(F.explode("pairs").alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").alias("value")
    ).where(F.col("value").isNotNull())


def award_amount_conflicts(silver: DataFrame) -> DataFrame:
    """Award ids whose rows carry two or more distinct planned amounts."""
    return (
        silver.where(F.col("id_bolsa").isNotNull())
        .groupBy("id_bolsa")
        .agg(
            F.countDistinct(AMOUNT).alias("amounts"),
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("amounts") >= 2)
    )


# Holder reports --------------------------------------------------------------------------------------

def holder_award_counts(silver: DataFrame) -> DataFrame:
    """Folded holder names that hold two or more distinct award ids."""
    named = silver.select(fold_name("bolsista").alias("holder_name"), "id_bolsa").where(
        F.col("holder_name").isNotNull()
    )
    return (
        named.groupBy("holder_name")
        .agg(F.countDistinct("id_bolsa").alias("award_ids"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("award_ids") >= 2)
    )


def holder_spelling_variants(landed: DataFrame) -> DataFrame:
    """Award ids whose holder is written several ways, and how many names remain after folding."""
    spelled = F.when(~F.col("bolsista").rlike(r"(?U)^\s*$"), F.col("bolsista"))
    return (
        landed.where(F.col("idbolsa").isNotNull())
        .groupBy("idbolsa")
        .agg(F.countDistinct(spelled).alias("spellings"), F.countDistinct(fold_name("bolsista")).alias("names"))
        .where(F.col("spellings") >= 2)
    )


def holders_across_institutions(silver: DataFrame) -> DataFrame:
    """Folded holder names seen at two or more title-cased institution acronyms."""
    named = silver.select(
        fold_name("bolsista").alias("holder_name"),
        title_case("instituicaoexecutora_sigla").alias("sigla"),
        "id_bolsa",
    ).where(F.col("holder_name").isNotNull())
    return (
        named.groupBy("holder_name")
        .agg(
            F.countDistinct("sigla").alias("institutions"),
            F.countDistinct("id_bolsa").alias("award_ids"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("institutions") >= 2)
    )


def holders_per_programme(silver: DataFrame) -> DataFrame:
    """Rows, award ids and distinct folded holder names per title-cased programme."""
    return silver.groupBy(title_case("programa").alias("programa")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id_bolsa").alias("award_ids"),
        F.countDistinct(fold_name("bolsista")).alias("holders"),
    )


# Institution names -----------------------------------------------------------------------------------

def institution_canonical_names(landed: DataFrame) -> DataFrame:
    """One canonical institution name per acronym: its most frequent spacing-normalised name.

    The landed rows are reduced once to counts per (acronym key, raw acronym, name); everything
    after that runs on those counts.
    """
    rows = landed.where(F.col("instituicaoexecutora_sigla").isNotNull()).select(
        F.upper(_trim_ws(F.col("instituicaoexecutora_sigla"))).alias("sigla_key"),
        F.col("instituicaoexecutora_sigla").alias("raw_sigla"),
        F.regexp_replace(_trim_ws(F.col("instituicaoexecutora_nome")), r"(?U)\s+", " ").alias("name"),
    )
    counts = rows.groupBy("sigla_key", "raw_sigla", "name").agg(F.count(F.lit(1)).alias("c"))
    per_key = counts.groupBy("sigla_key").agg(
        F.countDistinct("raw_sigla").alias("spellings"), F.sum("c").cast("bigint").alias("rows")
    )
    names = counts.where(F.col("name").isNotNull()).groupBy("sigla_key", "name").agg(F.sum("c").alias("c"))
    best = keep_first(names, ["sigla_key"], [F.col("c").desc(), F.col("name").asc()])
    return per_key.join(best.select("sigla_key", F.col("name").alias("canonical_name")), "sigla_key", "left").select(
        "sigla_key", "canonical_name", "spellings", "rows"
    )


def title_case_names(landed: DataFrame) -> DataFrame:
    """Each distinct raw acronym, institution name and programme with its title-cased form."""
    columns = ["instituicaoexecutora_sigla", "instituicaoexecutora_nome", "programa"]
    long = landed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("raw")) for c in columns])
        ).alias("v")
    ).select("v.source_column", "v.raw")
    distinct = long.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("source_column", "raw", title_case("raw").alias("titled"))


# Source-row profiles ---------------------------------------------------------------------------------

def duplicate_source_rows(landed: DataFrame) -> DataFrame:
    """Source row ids seen more than once with their count of distinct versions; null ids as one row."""
    version = F.struct(*[F.col(c) for c in models.AWARD_TEXT_COLUMNS])
    grouped = landed.groupBy("_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct(version).alias("versions")
    )
    return grouped.where(F.col("_id").isNull() | (F.col("occurrences") > 1))


def column_null_profile(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, empty strings, blank strings and distinct non-null values."""
    columns = columns or models.AWARD_TEXT_COLUMNS
    long = landed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("v")
    ).select("v.column_name", "v.value")
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == "").alias("empty"),
        F.count_if(_blank(v)).alias("blank"),
        F.countDistinct(v).alias("distinct_values"),
    )


# Star checks -----------------------------------------------------------------------------------------

def star_integrity_report(fact: DataFrame, holders: DataFrame, institutions: DataFrame,
                          calendar: DataFrame) -> DataFrame:
    """One row: fact rows, fact rows whose key finds no dimension row, and null keys per key."""
    h = holders.select("id_bolsa", F.lit(True).alias("_has_holder"))
    i = institutions.select("id", F.lit(True).alias("_has_institution"))
    c = calendar.select(F.col("data").alias("data_disponibilizacao"), F.lit(True).alias("_has_day"))
    keys = ["id", "id_bolsa", "data_disponibilizacao"]
    hot = hot_keys_by_column(fact, keys)
    joined = fact
    for key, dim in zip(keys, [i, h, c]):
        joined = skew_safe_left_join(joined, dim, key, hot=hot[key])
    return joined.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("id_bolsa").isNotNull() & F.col("_has_holder").isNull()).alias("missing_holder"),
        F.count_if(F.col("id").isNotNull() & F.col("_has_institution").isNull()).alias("missing_institution"),
        F.count_if(F.col("data_disponibilizacao").isNotNull() & F.col("_has_day").isNull()).alias("missing_day"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("id_bolsa").isNull()).alias("null_award_ids"),
        F.count_if(F.col("data_disponibilizacao").isNull()).alias("null_dates"),
    )


# Holder identity ---------------------------------------------------------------------------------

def holder_identity_clusters(silver: DataFrame) -> DataFrame:
    """Award ids grouped into components linked by shared folded holder names.

    Each id's cluster is the least id (code-point order) of its component; an id with no shared
    name is its own cluster.
    """
    from estrela.operators.components import connected_components

    ids = silver.where(F.col("id_bolsa").isNotNull()).select(F.col("id_bolsa").alias("node"))
    edges = silver.select(F.col("id_bolsa").alias("node"), fold_name("bolsista").alias("via"))
    return connected_components(ids, edges).select(F.col("node").alias("id_bolsa"), "cluster")
