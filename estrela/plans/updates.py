"""The award update feed: delivery dedup, validation, merging into silver and history.

The feed carries corrections and additions keyed by the source row id ``_id``. A change may be
delivered twice (identical rows with the same ``update_id``) and may arrive late. The latest valid
change per source row is decided by ``update_id`` alone, never by arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.functions.casts import cast_problem, failing_columns, lenient_cast
from estrela.functions.text import title_case
from estrela.operators.dedup import keep_first
from estrela.operators.joins import skew_safe_join
from estrela.operators.running import later_minimum
from estrela.plans import models
from estrela.session import checkpoint_root
from estrela.sinks.tables import Version, ensure_layers, finish_publishing, publish_together, refresh_table, write_version

# Typed update columns whose text must cast, in the order their problems are reported.
CHECKED_FIELDS = [f for f in models.SILVER_FIELDS if f.type != "string"]

OPS_LAYER = "ops"
QUARANTINE_TABLE = "award_updates_quarantine"
LEDGER_TABLE = "award_update_ledger"


def dedup_deliveries(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``; repeated deliveries are identical, so any copy will do.

    ``dropDuplicates`` keeps the first row per key with a partial aggregation on the map side, so a
    change delivered many times is reduced before the shuffle.
    """
    return updates.dropDuplicates(["update_id"])


def is_valid() -> Column:
    """True when every non-null typed value of an update casts to its silver type."""
    problems = [cast_problem(f.source, f.type) for f in CHECKED_FIELDS]
    ok = ~problems[0]
    for p in problems[1:]:
        ok = ok & ~p
    return ok


def quarantine(updates: DataFrame) -> DataFrame:
    """Distinct updates holding a value that does not cast, with the first failing column and its text."""
    unique = dedup_deliveries(updates)
    reason = F.coalesce(*[F.when(cast_problem(f.source, f.type), F.lit(f.source)) for f in CHECKED_FIELDS])
    value = F.coalesce(*[F.when(cast_problem(f.source, f.type), F.col(f.source)) for f in CHECKED_FIELDS])
    return unique.where(~is_valid()).select("update_id", "_id", reason.alias("reason"), value.alias("value"))


def conform_lenient(updates: DataFrame) -> DataFrame:
    """Updates typed like silver; values that do not cast become null and are named in ``bad_columns``."""
    cols = [F.col("update_id"), F.col("received_at")]
    cols += [lenient_cast(f.source, f.type).alias(f.target) for f in models.SILVER_FIELDS]
    cols.append(failing_columns(CHECKED_FIELDS).alias("bad_columns"))
    return updates.select(*cols)


def latest_valid(updates: DataFrame) -> DataFrame:
    """Per non-null source row id, its valid update with the greatest ``update_id``, typed as silver.

    Keeps ``update_id`` next to the silver columns so a merge can record what it applied.
    """
    valid = dedup_deliveries(updates).where(F.col("_id").isNotNull() & is_valid())
    latest = keep_first(valid, ["_id"], [F.col("update_id").desc()])
    typed = [lenient_cast(f.source, f.type).alias(f.target) for f in models.SILVER_FIELDS]
    return latest.select(*typed, "update_id")


def apply_updates(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Silver with every row of an updated id replaced by that id's one latest update row.

    Rows with a null id are never replaced; a source row id repeated on very many rows is handled by
    the skew-safe anti join.
    """
    kept = skew_safe_join(silver, latest.select("id"), "id", "left_anti")
    return kept.unionByName(latest.select(*models.SILVER_COLUMNS))


def applied_updates(spark: SparkSession) -> DataFrame:
    """The last applied ``update_id`` per source row id."""
    name = f"{OPS_LAYER}.{LEDGER_TABLE}"
    return spark.table(name) if spark.catalog.tableExists(name) else spark.createDataFrame([], "id string, update_id bigint")


def fresh_updates(spark: SparkSession, updates: DataFrame) -> DataFrame:
    """What ``latest_valid`` keeps and silver does not hold yet, stored once for the steps that read it.

    An update at or below the last applied one of its id is skipped, so replaying a batch, or a late update
    older than one already applied, changes nothing.
    """
    checkpoint_root(spark)
    applied = applied_updates(spark).withColumnRenamed("update_id", "applied")
    return latest_valid(updates).join(applied, "id", "left").where(
        F.col("applied").isNull() | (F.col("update_id") > F.col("applied"))).drop("applied").checkpoint()


def record_versions(spark: SparkSession, updates: DataFrame, fresh: DataFrame) -> list[Version]:
    """New versions of the quarantine and of the record of applied updates, to be published with silver."""
    bad = quarantine(updates)
    previous = f"{OPS_LAYER}.{QUARANTINE_TABLE}"
    if spark.catalog.tableExists(previous):
        bad = bad.unionByName(spark.table(previous)).dropDuplicates(["update_id"])
    applied = applied_updates(spark).join(fresh.select("id"), "id", "left_anti").unionByName(fresh.select("id", "update_id"))
    return [write_version(bad, OPS_LAYER, QUARANTINE_TABLE), write_version(applied, OPS_LAYER, LEDGER_TABLE)]


def merge_into_silver(spark: SparkSession, updates: DataFrame, layer: str = "silver",
                      table: str = "silver_bolsas_concedidas") -> dict[str, int]:
    """Merge an update batch into the silver table, once per update.

    Invalid updates go to the quarantine table. Silver, quarantine and the record of applied updates are
    written as new versions and swapped in together, so a job that dies leaves them in step.
    """
    ensure_layers(spark, [OPS_LAYER])
    finish_publishing(spark)
    fresh = fresh_updates(spark, updates)
    merged = write_version(apply_updates(spark.table(f"{layer}.{table}"), fresh), layer, table)
    quarantined, ledger = record_versions(spark, updates, fresh)
    publish_together(spark, [merged, quarantined, ledger])
    return {"silver_rows": merged.rows, "quarantined": quarantined.rows, "ledger_ids": ledger.rows}


def reset_ledger(spark: SparkSession) -> None:
    """Forget applied updates, as silver rebuilt from the landed awards holds none of them."""
    ensure_layers(spark, [OPS_LAYER])
    refresh_table(spark.createDataFrame([], "id string, update_id bigint"), OPS_LAYER, LEDGER_TABLE)


def silver_changes(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """The silver rows that merging ``latest`` (see ``latest_valid``) takes away and puts in their place.

    Columns: ``update_id``, ``side`` ('before' or 'after') and the silver columns. Silver without the
    'before' rows and with the 'after' rows is the merged table. An id whose only row equals its
    update is left out, as nothing changes for it.
    """
    checkpoint_root(silver.sparkSession)
    latest = latest.checkpoint()
    replacing = latest.select("id", "update_id", *[F.col(c).alias(f"new_{c}") for c in models.SILVER_COLUMNS[1:]])
    same = F.lit(True)
    for c in models.SILVER_COLUMNS[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    replaced = skew_safe_join(silver, replacing, "id", "inner").select(
        "update_id", *models.SILVER_COLUMNS, same.alias("same")).checkpoint()
    unchanged = replaced.groupBy("update_id").agg(F.count(F.lit(1)).alias("n"), F.every("same").alias("same")).where(
        (F.col("n") == 1) & F.col("same")).select("update_id")
    columns = ["update_id", "side", *models.SILVER_COLUMNS]
    before = replaced.withColumn("side", F.lit("before")).select(*columns)
    after = latest.withColumn("side", F.lit("after")).select(*columns)
    return skew_safe_join(before.unionByName(after), unchanged, "update_id", "left_anti")


def _month(timestamp: str) -> Column:
    """Months since year 0 of a timestamp's UTC day, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def totals_as_known(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows and planned amounts per year as silver stood at the end of each month of the update feed.

    Columns: ``known_in`` ('YYYY-MM'), ``ano``, ``awards`` and ``total_amount``. Every row of silver and
    every update holds from one month to another: until the first month in which a greater valid
    update of its id is there. Rows are summed per such stretch of months first, so only a small
    table is spread over the months. An id has at most one row per month before its updates are
    ordered, however many it gets.
    """
    month = _month("received_at")
    first, last = updates.agg(F.min(month), F.max(month)).first()
    if first is None:
        return silver.sparkSession.createDataFrame([], "known_in string, ano int, awards bigint, total_amount double")
    kinds = {f.target: lenient_cast(f.source, f.type) for f in models.SILVER_FIELDS}
    values = F.struct(kinds["ano"].alias("ano"), kinds["valortotalprevisto"].alias("amount"))
    newest = updates.where(F.col("_id").isNotNull() & is_valid()).groupBy(F.col("_id").alias("id"), month.alias("since")).agg(
        F.max("update_id").alias("update_id"), F.max_by(values, "update_id").alias("v"))
    by_month = Window.partitionBy("id").orderBy("since")
    earlier = F.max("update_id").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    winning = newest.withColumn("earlier", earlier).where("earlier is null or update_id > earlier").withColumn(
        "until", F.lead("since", 1, last + 1).over(by_month))
    checkpoint_root(silver.sparkSession)
    winning = winning.select("id", "since", "until", "v.ano", "v.amount", F.col("earlier").isNull().alias("is_first")).checkpoint()

    replaced = winning.where("is_first").select("id", F.col("since").alias("until"))
    landed = skew_safe_join(silver.select("id", "ano", F.col("valortotalprevisto").alias("amount")), replaced, "id").select(
        F.lit(first).alias("since"), F.coalesce("until", F.lit(last + 1)).alias("until"), "ano", "amount")
    stretches = landed.unionByName(winning.select("since", "until", "ano", "amount")).where("until > since").groupBy(
        "since", "until", "ano").agg(F.count(F.lit(1)).alias("awards"), F.sum("amount").alias("amount"))
    monthly = stretches.withColumn("m", F.explode(F.sequence(F.col("since"), F.col("until") - 1))).groupBy("m", "ano").agg(
        F.sum("awards").alias("awards"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))
    known_in = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1)
    return monthly.select(known_in.alias("known_in"), "ano", "awards", "total_amount")


def late_updates(updates: DataFrame, ranges: int | None = None) -> DataFrame:
    """Updates received after some update with a greater ``update_id``, with how far behind they were.

    The earliest arrival among greater ids is a suffix minimum over ``update_id`` order. It is computed
    without a global window by ``later_minimum``: update ids are range-partitioned, each range takes
    its own suffix minimum, and a table with one row per range carries the minimum of later ranges.
    Ranges follow the ids' actual spread, so a burst of dense ids is split like any other.
    """
    unique = dedup_deliveries(updates).select("update_id", "received_at").where(F.col("update_id").isNotNull())
    with_later = later_minimum(unique, "update_id", "received_at", out="earliest_later", ranges=ranges)
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("earliest_later")) / F.lit(1_000_000))
    return with_later.where(F.col("earliest_later") < F.col("received_at")).select(
        "update_id", "received_at", lag.cast("bigint").alias("lag_seconds")
    )


def _titled() -> list[Column]:
    return [
        title_case("instituicaoexecutora_sigla").alias("sigla_instituicao"),
        title_case("instituicaoexecutora_nome").alias("nome_instituicao"),
        title_case("programa").alias("programa"),
    ]


def _id_ranges(changes: DataFrame, bucket_rows: int) -> tuple[int, int]:
    """Start and width of equal ranges of ``from_update_id`` holding about ``bucket_rows`` changes."""
    stats = changes.agg(
        F.min("from_update_id").alias("lo"), F.max("from_update_id").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if stats is None or stats["lo"] is None:
        return 0, 1
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    ranges = max(1, -(-n // max(1, int(bucket_rows))))
    return lo, max(1, -(-(hi - lo + 1) // ranges))


TRIPLE = ["sigla_instituicao", "nome_instituicao", "programa"]


def institution_history(institutions: DataFrame, updates: DataFrame, bucket_rows: int = 1_000_000) -> DataFrame:
    """Versioned history of each source row's title-cased institution and programme.

    Version 1 is the institution dimension row; each valid update, in ``update_id`` order, opens a
    new version only when the title-cased triple changes (nulls equal to nulls).

    No window spans all of one id: events are cut into (id, update-id range) pieces of at most about
    ``bucket_rows`` updates. Each piece compares its rows with their predecessor; its first row is
    compared with the last row of the id's previous piece, taken from a small table with one row per
    piece. Version numbers are a running count within the piece plus the count of earlier pieces,
    again from that small table. A source row id carrying a large share of all updates is therefore
    spread over many tasks.
    """
    base = institutions.select("id", *TRIPLE, F.lit(None).cast("bigint").alias("from_update_id"))
    valid = dedup_deliveries(updates).where(F.col("_id").isNotNull() & is_valid())
    changes = valid.select(F.col("_id").alias("id"), *_titled(), F.col("update_id").alias("from_update_id"))
    lo, width = _id_ranges(changes, bucket_rows)
    piece = F.when(F.col("from_update_id").isNull(), F.lit(-1)).otherwise(
        F.floor((F.col("from_update_id") - F.lit(lo)) / F.lit(width))
    ).cast("long")
    # Four branches read the events; storing them once keeps the institution dimension (a full
    # shuffle and collated sort of silver) from being recomputed by each branch.
    checkpoint_root(updates.sparkSession)
    events = base.unionByName(changes).withColumn("piece", piece).checkpoint()

    in_piece = Window.partitionBy("id", "piece").orderBy(F.col("from_update_id").asc_nulls_first())
    ordered = events.select(
        "*", F.row_number().over(in_piece).alias("pos"), *[F.lag(c).over(in_piece).alias(f"prev_{c}") for c in TRIPLE]
    )
    # One row per (id, piece): the piece's last triple, then the previous piece's last triple.
    last = keep_first(events, ["id", "piece"], [F.col("from_update_id").desc_nulls_last()])
    pieces = Window.partitionBy("id").orderBy("piece")
    edges = last.select(
        "id", "piece", F.lag("piece").over(pieces).isNotNull().alias("has_before"),
        *[F.lag(c).over(pieces).alias(f"edge_{c}") for c in TRIPLE],
    )
    joined = ordered.join(edges, ["id", "piece"])
    first_in_piece = F.col("pos") == 1
    has_previous = ~first_in_piece | F.col("has_before")
    same = None
    for c in TRIPLE:
        previous = F.when(first_in_piece, F.col(f"edge_{c}")).otherwise(F.col(f"prev_{c}"))
        eq = previous.eqNullSafe(F.col(c))
        same = eq if same is None else same & eq
    opened = joined.where(~has_previous | ~same).select("id", "piece", *TRIPLE, "from_update_id")

    counts = opened.groupBy("id", "piece").agg(F.count(F.lit(1)).alias("k"))
    before = Window.partitionBy("id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "id", "piece", F.coalesce(F.sum("k").over(before), F.lit(0)).alias("before"),
        F.sum("k").over(Window.partitionBy("id")).alias("total"),
    )
    numbered = opened.join(offsets, ["id", "piece"]).withColumn(
        "version", (F.col("before") + F.row_number().over(in_piece)).cast("int")
    )
    return numbered.select(
        "id", "version", *TRIPLE, "from_update_id", (F.col("version") == F.col("total")).alias("is_current"),
    )
