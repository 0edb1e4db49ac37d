"""Learn whether two holder spellings name the same person, beyond folding case, accents and spaces.

Within an award id, names that still differ after folding belong to different people, so the data
has no labelled near-miss spellings. Training pairs are therefore made from the data itself, and stay
linear in it (no group ever emits all of its pairs):

- same person: a canonical folded name against a deterministic edit of itself (a letter dropped,
  two letters swapped, a middle name cut to its initial, a connective such as 'da' dropped);
- different people: two folded names of one award id that differ, and a canonical name against
  the canonical name of the next award id in a hashed order (a window over hash buckets).

Features are string similarities computed in the JVM (edit distance, token overlap, phonetic code,
initials); a logistic regression (Spark MLlib) learns the decision, and award ids held out by hash
measure it. The scored output compares every spelling of an award id with the id's canonical one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions.text import fold_name
from estrela.operators.dedup import keep_first
from estrela.operators.joins import skew_safe_join
from estrela.session import checkpoint_root, stored

FEATURES = ["edit_similarity", "token_jaccard", "first_token_same", "last_token_same", "sound_same",
            "length_ratio", "initials_same"]
HASH_BUCKETS = 4096
HOLDOUT_BUCKETS = 5


def _tokens(c: Column) -> Column:
    return F.split(c, " ")


def _initials(tokens: Column) -> Column:
    return F.array_join(F.transform(tokens, lambda x: F.substring(x, 1, 1)), "")


def similarity_features(a: Column, b: Column) -> list[Column]:
    """Similarity of two folded names, each in [0, 1]."""
    ta, tb = _tokens(a), _tokens(b)
    longest = F.greatest(F.length(a), F.length(b))
    return [
        (1 - F.levenshtein(a, b) / F.greatest(longest, F.lit(1))).alias("edit_similarity"),
        (F.size(F.array_intersect(ta, tb)) / F.greatest(F.size(F.array_union(ta, tb)), F.lit(1))).alias(
            "token_jaccard"),
        (F.element_at(ta, 1) == F.element_at(tb, 1)).cast("double").alias("first_token_same"),
        (F.element_at(ta, -1) == F.element_at(tb, -1)).cast("double").alias("last_token_same"),
        (F.soundex(a) == F.soundex(b)).cast("double").alias("sound_same"),
        (F.least(F.length(a), F.length(b)) / F.greatest(longest, F.lit(1))).alias("length_ratio"),
        (_initials(ta) == _initials(tb)).cast("double").alias("initials_same"),
    ]


def spellings(landed: DataFrame) -> DataFrame:
    """Distinct (award id, spelling) with its folded name, null for a blank one, and how many rows use it."""
    used = landed.where(F.col("idbolsa").isNotNull() & F.col("bolsista").isNotNull()).groupBy(
        F.col("idbolsa").alias("id_bolsa"), F.col("bolsista").alias("spelling")).agg(F.count(F.lit(1)).alias("uses"))
    return used.select("id_bolsa", "spelling", fold_name("spelling").alias("folded"), "uses")


def compared_spellings(landed: DataFrame) -> DataFrame:
    """``spellings`` next to the canonical one of their award id, stored, as learning and scoring read them often.

    The spellings of an award id that very many rows share, such as a placeholder, are spread over tasks.
    """
    # Blank names go only after storing; Spark would otherwise fold the name of every row to drop them first.
    spelled = stored(spellings(landed), "spellings").where("folded is not null")
    return stored(skew_safe_join(spelled, canonical_spellings(spelled), "id_bolsa", "inner"), "compared-spellings")


# Portuguese name connectives that a variant may leave out.
CONNECTIVES = ["da", "de", "do", "das", "dos", "e"]


def canonical_spellings(spelled: DataFrame) -> DataFrame:
    """Per award id, its most used spelling (ties to the least in code-point order)."""
    return keep_first(spelled, ["id_bolsa"], [F.col("uses").desc(), F.col("spelling").asc()]).select(
        "id_bolsa", F.col("spelling").alias("canonical"), F.col("folded").alias("canonical_folded")
    )


def edited(name: Column, seed: Column) -> Column:
    """A deterministic near-miss of ``name``, chosen by ``seed``: drop, swap, initial or connective."""
    n = F.length(name)
    pos = (F.pmod(F.shiftright(seed, 8), F.greatest(n - 1, F.lit(1))) + 1).cast("int")
    dropped = F.concat(name.substr(F.lit(1), pos - 1), name.substr(pos + 1, n))
    swapped = F.concat(name.substr(F.lit(1), pos - 1), name.substr(pos + 1, F.lit(1)), name.substr(pos, F.lit(1)),
                       name.substr(pos + 2, n))
    tokens = F.split(name, " ")
    middle = F.transform(tokens, lambda t, i: F.when((i > 0) & (i < F.size(tokens) - 1), F.substring(t, 1, 1))
                         .otherwise(t))
    initial = F.array_join(middle, " ")
    without = F.array_join(F.filter(tokens, lambda t: ~t.isin(*CONNECTIVES)), " ")
    op = F.pmod(seed, F.lit(4))
    return (
        F.when((op == 3) & (without != name), without)
        .when((op == 2) & (F.size(tokens) >= 3), initial)
        .when(op == 1, swapped)
        .otherwise(dropped)
    )


def training_pairs(compared: DataFrame) -> DataFrame:
    """Labelled pairs of folded names: edits of a name (1.0) and names of different people (0.0)."""
    canonical = compared.where(F.col("spelling") == F.col("canonical")).select("id_bolsa", "canonical_folded")
    seed = F.xxhash64("id_bolsa", "canonical_folded")
    same = canonical.select(
        "id_bolsa", F.col("canonical_folded").alias("a"), edited(F.col("canonical_folded"), seed).alias("b"),
        F.lit(1.0).alias("label"),
    ).where(F.col("a") != F.col("b"))
    within = compared.where(F.col("folded") != F.col("canonical_folded")).select(
        "id_bolsa", F.col("canonical_folded").alias("a"), F.col("folded").alias("b"), F.lit(0.0).alias("label")).distinct()
    h = F.xxhash64("id_bolsa")
    bucket = Window.partitionBy(F.pmod(h, F.lit(HASH_BUCKETS))).orderBy(h, "id_bolsa")
    neighbour = canonical.select(
        "id_bolsa", F.col("canonical_folded").alias("a"), F.lead("canonical_folded").over(bucket).alias("b"),
        F.lit(0.0).alias("label"),
    ).where(F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    return same.unionByName(within).unionByName(neighbour)


def with_features(pairs: DataFrame) -> DataFrame:
    return pairs.select("*", *similarity_features(F.col("a"), F.col("b")))


def _holdout(c: str = "id_bolsa") -> Column:
    return F.pmod(F.xxhash64(c), F.lit(HOLDOUT_BUCKETS)) == 0


@dataclass
class MatchModel:
    model: PipelineModel
    holdout_auc: float


def fit_match_model(landed: DataFrame) -> MatchModel:
    """Fit on pairs of award ids outside the hold-out; area under ROC on the held-out ids."""
    return fit_on_spellings(compared_spellings(landed))


def fit_on_spellings(compared: DataFrame) -> MatchModel:
    """``fit_match_model`` on the awards' ``compared_spellings``."""
    pairs = stored(with_features(training_pairs(compared)).select("label", *FEATURES, _holdout().alias("held_out")), "training-pairs")
    train, test = pairs.where("not held_out"), pairs.where("held_out")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipeline.fit(train)
    return MatchModel(model, area_under_roc(model.transform(test)))


def area_under_roc(scored: DataFrame, bins: int = 10_000) -> float:
    """Area under the ROC curve from a histogram of match probabilities per label.

    The histogram has at most ``bins`` rows per label, so only it reaches the driver; ties within a
    bin count one half, as in the rank (Mann-Whitney) form.
    """
    p = vector_to_array(F.col("probability"))[1]
    binned = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    hist = scored.groupBy(binned.alias("bin")).agg(
        F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg")
    ).collect()
    total_pos = sum(r.pos for r in hist)
    total_neg = sum(r.neg for r in hist)
    if total_pos == 0 or total_neg == 0:
        return float("nan")
    wins, negatives_below = 0.0, 0
    for r in sorted(hist, key=lambda r: r.bin):
        wins += r.pos * (negatives_below + 0.5 * r.neg)
        negatives_below += r.neg
    return wins / (total_pos * total_neg)


def score_spellings(landed: DataFrame, fitted: MatchModel) -> DataFrame:
    """Every spelling of an award id against the id's canonical spelling, with the match probability.

    Spellings equal after folding are matches by definition (probability 1).
    """
    return score_compared(compared_spellings(landed), fitted)


def score_compared(compared: DataFrame, fitted: MatchModel) -> DataFrame:
    """``score_spellings`` of the awards' ``compared_spellings``."""
    scored = fitted.model.transform(with_features(compared.withColumnsRenamed({"folded": "a", "canonical_folded": "b"})))
    prob = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(vector_to_array(F.col("probability"))[1])
    return scored.select(
        "id_bolsa", "spelling", "canonical", *FEATURES, prob.alias("match_probability"),
        (prob >= 0.5).alias("same_person"),
    )


# Pairs of registered names ----------------------------------------------------------------------------

# Names of one award that are compared in one task.
BLOCK_NAMES = 1000


def named_registrations(registrations: DataFrame) -> DataFrame:
    """id_bolsa, name (folded) and person of every registration that has all three; a person is a register number."""
    person = F.ltrim(F.regexp_replace("cadastro", "[^0-9]", ""), F.lit("0"))
    return registrations.select(F.col("idbolsa").alias("id_bolsa"), fold_name("bolsista").alias("name"), person.alias("person")).where(
        "id_bolsa is not null and name is not null and person != ''")


def registered_names(registrations: DataFrame) -> DataFrame:
    """id_bolsa, name (folded) and the persons who registered it on that award."""
    return named_registrations(registrations).groupBy("id_bolsa", "name").agg(F.collect_set("person").alias("persons"))


def registered_pairs(registrations: DataFrame, block_names: int = BLOCK_NAMES) -> DataFrame:
    """Every pair of different names registered on one award: id_bolsa, name_a < name_b, same_person and edits.

    An award's names are dealt into blocks of about ``block_names``, and each pair of blocks meets in a key of its
    own, so an award with very many names is compared by many tasks.
    """
    names = stored(registered_names(registrations), "registered-names")
    blocks = names.groupBy("id_bolsa").agg(F.ceil(F.count(F.lit(1)) / block_names).cast("int").alias("blocks")).where("blocks > 0")
    dealt = names.join(blocks, "id_bolsa").withColumn("block", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id_bolsa", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "name", "persons")
    a, b = (meeting.select("id_bolsa", "low", "high", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "name", "persons")]) for side in "ab")
    pairs = a.join(b, ["id_bolsa", "low", "high"]).where("name_a < name_b and (low = high or block_a != block_b)")
    return pairs.select("id_bolsa", "name_a", "name_b", F.arrays_overlap("persons_a", "persons_b").alias("same_person"),
                        F.levenshtein("name_a", "name_b").alias("edits"))


def match_quality(pairs: DataFrame, fitted: MatchModel) -> DataFrame:
    """How a matcher decides ``registered_pairs``, by their number of edits: pairs, same_pairs, hits and false_hits."""
    judged = fitted.model.transform(with_features(pairs.withColumnsRenamed({"name_a": "a", "name_b": "b"})))
    called = vector_to_array(F.col("probability"))[1] >= 0.5
    return judged.groupBy("edits").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("same_person").alias("same_pairs"),
        F.count_if(F.col("same_person") & called).alias("hits"), F.count_if(~F.col("same_person") & called).alias("false_hits"))


# Amounts per person -----------------------------------------------------------------------------------

def _dealt(names: DataFrame, block: str, block_names: int) -> tuple[DataFrame, DataFrame]:
    """``names`` with a block number per award, and the number of blocks of each award."""
    blocks = names.groupBy("id_bolsa").agg(F.ceil(F.count(F.lit(1)) / block_names).cast("int").alias(f"{block}s"))
    return names.join(blocks, "id_bolsa").withColumn(block, F.pmod(F.xxhash64("name"), F.col(f"{block}s")).cast("int")).drop(f"{block}s"), blocks


def nearest_persons(asked: DataFrame, registered: DataFrame, block_names: int = BLOCK_NAMES) -> DataFrame:
    """For each award and name in ``asked``, the least and greatest person among the nearest names registered on it.

    A name fits if its edits are at most half the longer name. Both sides are dealt into blocks and each pair of
    blocks meets in a key of its own, so an award with very many names is compared by many tasks.
    """
    left, left_blocks = _dealt(asked.select("id_bolsa", "name"), "left_block", block_names)
    right, right_blocks = _dealt(registered.withColumn("other", F.col("name")), "right_block", block_names)
    left = left.join(right_blocks, "id_bolsa").withColumn("right_block", F.explode(F.sequence(F.lit(0), F.col("right_blocks") - 1)))
    right = right.join(left_blocks, "id_bolsa").withColumn("left_block", F.explode(F.sequence(F.lit(0), F.col("left_blocks") - 1)))
    edits, longer = F.levenshtein("name", "other"), F.greatest(F.length("name"), F.length("other"))
    fitting = left.join(right.drop("name"), ["id_bolsa", "left_block", "right_block"]).where(
        (F.abs(F.length("name") - F.length("other")) * 2 <= longer) & (edits * 2 <= longer))
    per_distance = fitting.groupBy("id_bolsa", "name", edits.alias("edits")).agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    nearest = per_distance.groupBy("id_bolsa", "name").agg(F.min(F.struct("edits", "least", "greatest")).alias("n"))
    return nearest.select("id_bolsa", "name", F.col("n.least").alias("near_least"), F.col("n.greatest").alias("near_greatest"))


def amount_by_person(silver: DataFrame, registrations: DataFrame, block_names: int = BLOCK_NAMES) -> DataFrame:
    """Planned amounts per registered person: person, name, award_ids, rows and total_amount.

    An award row belongs to the person whose name on that award is nearest to the row's holder, however it is
    spelled. Rows without a fitting name, or with several persons equally near, form one row of their own with a
    null person. Rows are summed per award and name first, and only names that nobody registered as they stand
    are compared with others.
    """
    register = named_registrations(registrations)
    registered = register.groupBy("id_bolsa", "name").agg(F.min("person").alias("least"), F.max("person").alias("greatest"))
    used = silver.groupBy("id_bolsa", fold_name("bolsista").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("valortotalprevisto").alias("amount"))
    checkpoint_root(silver.sparkSession)
    known = used.join(registered, ["id_bolsa", "name"], "left").checkpoint()
    near = nearest_persons(known.where("least is null and id_bolsa is not null and name is not null"), registered, block_names)
    least, greatest = F.coalesce("least", "near_least"), F.coalesce("greatest", "near_greatest")
    owned = known.join(near, ["id_bolsa", "name"], "left").withColumn("person", F.when(least == greatest, least))
    totals = owned.groupBy("person").agg(F.countDistinct("id_bolsa").alias("award_ids"), F.sum("rows").alias("rows"),
                                         F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))
    spelled = register.groupBy("person", "name").agg(F.count(F.lit(1)).alias("uses"))
    names = keep_first(spelled, ["person"], [F.col("uses").desc(), F.col("name").asc()]).select("person", "name")
    return totals.join(names, "person", "left").select("person", "name", "award_ids", "rows", "total_amount")
