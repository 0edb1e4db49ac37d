"""Typical planned amounts per programme and institution, and how unusual each award's amount is.

The profile is robust: per group it keeps the median and the median absolute deviation (MAD) of the
log amount, both from Greenwald-Khanna sketches (``percentile_approx``), so memory per group is
bounded however many rows a programme has. A group's profile is blended with its programme's, and that with
the profile of all rows, by weights that grow smoothly with the rows behind them: a few rows say little, and one
more row never changes much. A row's score is its robust z-score, ``|log amount - median| / (1.4826 * MAD)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.functions.text import title_case
from estrela.operators.joins import hot_keys_by_column, skew_safe_join
from estrela.session import checkpoint_root

# Rows at which a group's own profile counts as much as the wider one.
EVEN_ROWS = 30
ACCURACY = 10_000
SCALE = 1.4826
THRESHOLD = 3.5
# Smallest spread used when a group's amounts are nearly all equal (in log units).
MIN_SPREAD = 0.05


def _log_amount() -> Column:
    return F.log1p(F.greatest(F.col("valortotalprevisto"), F.lit(0.0)))


def _keyed(silver: DataFrame) -> DataFrame:
    programme = F.coalesce(title_case("programa"), F.lit(""))
    institution = F.coalesce(title_case("instituicaoexecutora_sigla"), F.lit(""))
    return silver.select(
        "id", "id_bolsa", "valortotalprevisto",
        programme.alias("programme_key"), institution.alias("institution_key"),
        F.concat(programme, F.lit("\u0001"), institution).alias("group_key"),
        F.lit("").alias("all_rows"),
    ).withColumn("x", F.when(F.col("valortotalprevisto").isNotNull(), _log_amount()))


# Profile levels, from the most specific: name and the one key column identifying a group.
LEVELS = [("group", "group_key", "programme_institution"), ("programme", "programme_key", "programme"),
          ("all", "all_rows", "all")]


def fit_amount_profile(silver: DataFrame) -> dict[str, DataFrame]:
    """Robust amount profiles at three levels: (programme, institution), programme, and all rows.

    Each row with an amount stands once for each level, under a key naming the level and its group,
    so all levels come from the same passes: one sketch aggregate for the median, a skew-safe join
    that brings each group's median back to its rows (the all-rows key holds every row, and one
    programme may hold a large share), and one sketch aggregate for the MAD. The sketches merge on
    the map side, so no task gathers a group's rows.
    """
    rows = _keyed(silver).where(F.col("x").isNotNull())
    per_level = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(key).alias("key")) for _, key, level in LEVELS
    ]))
    levelled = rows.select("x", per_level.alias("g")).select(
        "x", F.concat(F.col("g.level"), F.lit("\u0002"), F.col("g.key")).alias("lk"), "g.level", "g.key"
    )
    centre = levelled.groupBy("lk").agg(
        F.first("level").alias("level"), F.first("key").alias("key"),
        F.count(F.lit(1)).alias("n"), F.percentile_approx("x", 0.5, ACCURACY).alias("median"),
    )
    spread = (
        skew_safe_join(levelled.select("lk", "x"), centre.select("lk", "median"), "lk", "inner")
        .groupBy("lk")
        .agg(F.percentile_approx(F.abs(F.col("x") - F.col("median")), 0.5, ACCURACY).alias("mad"))
    )
    # One small row per group, stored once: the three levels below read it instead of recomputing it.
    checkpoint_root(silver.sparkSession)
    profile = centre.join(spread, "lk").checkpoint()
    return {
        name: profile.where(F.col("level") == level).select(F.col("key").alias(key), "n", "median", "mad", "level")
        for name, key, level in LEVELS
    }


def score_amounts(silver: DataFrame, profile: dict[str, DataFrame], even_rows: int = EVEN_ROWS,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Each row with its group's typical amount, its robust z-score and whether it is unusual.

    ``own_share`` is the weight of the group's own amounts in its profile, 0 for a group that the profile does not
    know. Each level's profile has one row per group, and rows join it skew-safely on the level's key.
    """
    joined = _keyed(silver)
    hot = hot_keys_by_column(joined, [key for _, key, _ in LEVELS])
    for name, key, _ in LEVELS:
        p = profile[name].select(key, *[F.col(c).alias(f"{c}_{name}") for c in ("n", "median", "mad")])
        joined = skew_safe_join(joined, p, key, "left", hot=hot[key])

    def weight(name: str) -> Column:
        n = F.coalesce(F.col(f"n_{name}"), F.lit(0))
        return n / (n + F.lit(even_rows))

    def blended(value: str) -> Column:
        wide = F.col(f"{value}_all")
        for name in ("programme", "group"):
            wide = wide + weight(name) * (F.coalesce(f"{value}_{name}", F.lit(0.0)) - wide)
        return wide

    median = blended("median")
    z = F.abs(F.col("x") - median) / F.greatest(F.lit(SCALE) * blended("mad"), F.lit(MIN_SPREAD))
    return joined.select(
        "id", "id_bolsa", F.col("programme_key").alias("programa"),
        F.col("institution_key").alias("sigla_instituicao"), "valortotalprevisto",
        F.expm1(median).alias("typical_amount"), weight("group").alias("own_share"),
        z.alias("robust_z"), (z > threshold).alias("is_unusual"),
    )
