"""The warehouse models: bronze load, silver typing, the fact table and the three dimensions.

Each model is a function from DataFrame to DataFrame, so it can run on the catalogue tables of a
full build or on any DataFrame with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.functions.calendar_labels import calendar_attributes, month_name, quarter_label, year_month
from estrela.functions.casts import Field, conform, lenient_cast
from estrela.functions.text import title_case
from estrela.operators.dates import date_spine
from estrela.operators.dedup import NAME_COLLATION, binary_tiebreak, collated, keep_first
from estrela.operators.joins import hot_keys_by_column, skew_safe_left_join

# The landed award columns, in landed order.
AWARD_TEXT_COLUMNS = [
    "_id", "ano", "instituicaoexecutora_sigla", "instituicaoexecutora_nome", "programa",
    "idbolsa", "bolsista", "valortotalprevisto", "datadisponibilizacao",
]

# Silver columns: source name, silver name, type.
SILVER_FIELDS = [
    Field("_id", "id", "string"),
    Field("ano", "ano", "int"),
    Field("instituicaoexecutora_sigla", "instituicaoexecutora_sigla", "string"),
    Field("instituicaoexecutora_nome", "instituicaoexecutora_nome", "string"),
    Field("programa", "programa", "string"),
    Field("idbolsa", "id_bolsa", "string"),
    Field("bolsista", "bolsista", "string"),
    Field("valortotalprevisto", "valortotalprevisto", "double"),
    Field("datadisponibilizacao", "data_disponibilizacao", "date"),
]
SILVER_COLUMNS = [f.target for f in SILVER_FIELDS]
FACT_COLUMNS = ["id", "ano", "id_bolsa", "valortotalprevisto", "data_disponibilizacao"]

# Values that the bronze load reads as missing.
NULL_TOKENS = ["", "null"]


def load_bronze(landed: DataFrame) -> DataFrame:
    """Landed award text as bronze: exactly ``''`` and ``'null'`` become null; nothing is typed."""
    return landed.select(
        *[F.when(F.col(c).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
          for c in landed.columns]
    )


def silver_awards(raw: DataFrame) -> DataFrame:
    """Type and rename the raw award columns; any value that does not cast fails the job."""
    return conform(raw, SILVER_FIELDS, on_error="fail")


def silver_lenient(raw: DataFrame) -> DataFrame:
    """Silver typing where values that do not cast become null (for reports over uncertain text)."""
    return conform(raw, SILVER_FIELDS, on_error="null")


def award_dates(raw: DataFrame, source: str = "datadisponibilizacao", name: str = "data") -> DataFrame:
    """The availability date of every landed row, read as a date (``YYYY-MM-DD`` only)."""
    return raw.select(lenient_cast(source, "date").alias(name))


def fact_awards(silver: DataFrame) -> DataFrame:
    """Five silver columns for every source row: no filter, dedup or aggregation."""
    return silver.select(*FACT_COLUMNS)


def dim_holders(silver: DataFrame, collation: str = NAME_COLLATION) -> DataFrame:
    """One holder per award id: the first name under ``collation`` among non-empty names.

    Null ids and null or ``''`` names are removed first; a blank ``' '`` name stays.
    Names equal under the collation are ordered by code point, so the result is unique.
    """
    named = silver.where(
        F.col("id_bolsa").isNotNull() & F.col("bolsista").isNotNull() & (F.col("bolsista") != "")
    ).select("id_bolsa", "bolsista").distinct()
    # Distinct pairs first (a cheap binary hash aggregate, partial on the map side), so the collated
    # sort only sees each spelling once per award id.
    order = [collated("bolsista", collation).asc(), F.col("bolsista").asc()]
    return keep_first(named, ["id_bolsa"], order)


def institutions_titled(silver: DataFrame) -> DataFrame:
    """Source row id with its title-cased acronym, name and programme."""
    return silver.select(
        "id",
        title_case("instituicaoexecutora_sigla").alias("sigla_instituicao"),
        title_case("instituicaoexecutora_nome").alias("nome_instituicao"),
        title_case("programa").alias("programa"),
    )


def dim_institutions(silver: DataFrame, collation: str = NAME_COLLATION) -> DataFrame:
    """One whole row per source row id, title-cased.

    The kept row has the greatest key, the first non-null of the three title-cased values, under
    ``collation``; a null key wins. Equal keys go to the row least by the three values in code-point
    order, nulls last, so rows are never mixed.
    """
    titled = institutions_titled(silver).where(F.col("id").isNotNull())
    key = collated(F.coalesce("sigla_instituicao", "nome_instituicao", "programa"), collation)
    order = [key.desc_nulls_first()] + binary_tiebreak(["sigla_instituicao", "nome_instituicao", "programa"])
    return keep_first(titled, ["id"], order)


def dim_calendar(silver: DataFrame, date_col: str = "data_disponibilizacao") -> DataFrame:
    """Every day from the first to the last date, gaps filled, with the Portuguese labels."""
    return calendar_attributes(date_spine(silver, date_col, "data"), "data")


def award_star(silver: DataFrame) -> DataFrame:
    """The fact joined to its three dimensions, one row per fact row, all derived from ``silver``."""
    return join_star(fact_awards(silver), dim_institutions(silver), dim_holders(silver))


def join_star(fact: DataFrame, institutions: DataFrame, holders: DataFrame) -> DataFrame:
    """Fact rows with what the dimensions say about them, one row per fact row.

    Institutions and holders are joined on their unique keys with ``skew_safe_left_join``: null keys
    pass through and a hot award id joins a broadcast of its one dimension row, so no task receives
    a hot key's rows. The calendar attributes are a pure function of the date, and the dense
    calendar covers every fact date, so they are computed on the fact rows instead of joined: the
    result is the same without a join.
    """
    hot = hot_keys_by_column(fact, ["id", "id_bolsa"])
    star = skew_safe_left_join(
        skew_safe_left_join(fact, institutions, "id", hot=hot["id"]), holders, "id_bolsa", hot=hot["id_bolsa"]
    )
    day = F.col("data_disponibilizacao")
    return star.select(
        "id", "ano", "id_bolsa", "valortotalprevisto", "data_disponibilizacao",
        "sigla_instituicao", "nome_instituicao", "programa", "bolsista",
        year_month(day).alias("ano_mes"),
        month_name(day).alias("nome_mes"),
        quarter_label(day).alias("trimestre"),
    )


def fact_with_institution(silver: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows (plus ``extra`` silver columns) with the institution dimension's title-cased acronym.

    The acronym is null where the row's id finds no dimension row (a null id).
    """
    institutions = dim_institutions(silver).select("id", "sigla_instituicao")
    rows = silver.select(*FACT_COLUMNS, *[F.col(c).alias(f"raw_{c}") for c in extra])
    return skew_safe_left_join(rows, institutions, "id")
