"""Groups of nearly equal documents, by weighted minimum hashing (BagMinHash).

A document is a bag of shingles, runs of five words with the times that each stands there. Every
shingle starts Poisson processes whose points have a time, a place in the signature and a weight; a
point counts if the shingle is in the bag often enough to reach that weight. The weights are cut at
powers of two, one process for each stretch, so a frequent shingle costs few more steps than a rare
one. Each place of the signature keeps its earliest point. Two signatures agree in a place with a
probability equal to the weighted Jaccard similarity of their bags.

Signatures are cut into bands. Texts with a common band are compared by their whole bags, and
links of at least the wanted similarity are followed to groups. Texts are first compared with the least
text of their buckets, which forms most groups cheaply. Then all texts that share a bucket but are not
in one group yet are compared with each other, large buckets as blocks of texts against blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.passages import in_slices
from estrela.llm.rolling import BASE, U, joined_words, mixed
from estrela.operators.components import connected_components
from estrela.operators.joins import joined_small
from estrela.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
# With 30 bands of 5 places, two texts of similarity 0.8 share none once in 150,000 times.
BANDS, PLACES = 30, 5
# In so many of the bands, texts are first compared with the least text of their bucket.
FIRST_BANDS = 15
# Buckets of up to so many texts are compared as pairs, larger ones in blocks of about so many texts.
SMALL_BUCKET, BLOCK = 12, 256


def shingle_bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of many texts: the row of the text, the shingle's hash, and its count there.

    A text of one to four words is a single shingle; one without words has none.
    """
    words, offsets = joined_words(texts)
    sizes = np.diff(offsets)
    runs = np.maximum(sizes - SHINGLE + 1, np.minimum(sizes, 1))
    row = np.repeat(np.arange(len(texts)), runs)
    first = np.arange(len(row)) + np.repeat(offsets[:-1] - np.cumsum(runs) + runs, runs)
    powers = np.array([pow(BASE, k, 1 << 64) for k in range(SHINGLE)], U)
    padded = np.concatenate([words, np.zeros(SHINGLE, U)])
    moving = sum(padded[k:len(words) + k] * powers[k] for k in range(SHINGLE))
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        moving[offsets[i]] = (words[offsets[i]:offsets[i + 1]] * powers[:sizes[i]]).sum()
    # The row above, 40 bits of the hash below: one sort brings equal shingles of a text together.
    both = np.sort((row.astype(U) << U(40)) | (mixed(moving[first]) >> U(24)))
    at = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])[:len(both)])
    return (both[at] >> U(40)).astype(np.int64), mixed(both[at] & U((1 << 40) - 1)), np.diff(np.append(at, len(both)))


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> U(12)).astype(float) + 0.5) / (1 << 52)


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, places: int) -> np.ndarray:
    """The signature of each of ``texts`` bags: a matrix of 64-bit values, all equal for an empty bag."""
    earliest = np.full(texts * places, np.inf)
    weight = np.bincount(row, count, texts)
    # Rarely is any place still empty by this time; bags where one is go on for twice as long.
    until = (np.log(places) + 2.5) / np.maximum(weight, 1)
    open_rows = weight > 0
    stretches = [(0, 1), *((1 << k, 1 << k) for k in range(int(count.max()).bit_length()))] if len(count) else []
    while open_rows.any():
        for low, width in stretches:
            some = open_rows[row] & (count > low)
            r, state, top = row[some], mixed(shingle[some] + U(low)), count[some]
            time = np.zeros(len(r))
            while len(r):
                state = mixed(state + U(0x632BE59BD9B4E019))
                time = time - np.log(_uniform(state)) / (width * places)
                going = time <= until[r]
                r, state, time, top = r[going], state[going], time[going], top[going]
                other = mixed(state ^ U(0xD1B54A32D192ED03))
                place = (((other >> U(32)) * U(places)) >> U(32)).astype(np.int64)
                reached = low + _uniform(mixed(other)) * width < top if width > 1 else slice(None)
                np.minimum.at(earliest, (r * places + place)[reached], time[reached])
        open_rows &= np.isinf(earliest.reshape(texts, places)).any(1)
        until = np.where(open_rows, 2 * until, until)
    # The last bits of a logarithm may differ between machines.
    return (earliest.view(U) >> U(12)).reshape(texts, places)


def band_hashes(texts: list[str | None]) -> list[np.ndarray | None]:
    """The hash of each band of each text; None for texts without words."""
    row, shingle, count = shingle_bags(texts)
    signature = signatures(row, shingle, count, len(texts), BANDS * PLACES).reshape(len(texts), BANDS, PLACES)
    band = np.broadcast_to(np.arange(BANDS, dtype=U), (len(texts), BANDS))
    for k in range(PLACES):
        band = mixed(band * U(31) + signature[:, :, k])
    filled = np.bincount(row, minlength=len(texts)) > 0
    return [b if f else None for b, f in zip(band.view(np.int64), filled, strict=True)]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags, each an array with every item as often as it counts."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = np.minimum(n[i], m[j]).sum()
    return float(both / max(len(a) + len(b) - both, 1))


def links_between(left: list[np.ndarray], right: list[np.ndarray], left_groups: np.ndarray, right_groups: np.ndarray,
                  least: float) -> list[tuple[int, int]]:
    """Pairs of groups to join because a bag on the left and one on the right are similar.

    Bags of one group, or of groups that earlier pairs join, are not compared.
    """
    def numbered(bag: np.ndarray) -> np.ndarray:
        # Equal items are numbered, so that two bags have as many in common as two sets.
        bag = np.sort(bag).astype(U)
        return (bag << U(32)) | (np.arange(len(bag)) - np.searchsorted(bag, bag)).astype(U)

    names, group = np.unique(np.concatenate([left_groups, right_groups]), return_inverse=True)
    sizes = np.array([len(b) for b in right])
    items, item = np.unique(np.concatenate([numbered(b) for b in right]), return_inverse=True)
    starts, links = np.cumsum(sizes) - sizes, []
    for i, bag in enumerate(left):
        others = group[len(left):] != group[i]
        if not others.any():
            continue
        held = np.zeros(len(items), bool)
        held[np.intersect1d(items, numbered(bag), assume_unique=True, return_indices=True)[1]] = True
        both = np.add.reduceat(held[item], starts, dtype=np.int64)
        for g in np.unique(group[len(left):][others & (both / (len(bag) + sizes - both) >= least)]):
            links.append((int(names[group[i]]), int(names[g])))
            group[group == g] = group[i]
    return links


def first_pairs(bands: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of the least text in a bucket and another one there, from ``node`` and ``bands``."""
    members = bands.select("node", F.explode(F.slice("bands", 1, FIRST_BANDS)).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    return members.join(shared, "bucket").where("node > a").select("a", F.col("node").alias("b")).distinct()


def open_members(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket``, ``node``, ``cluster`` and ``size`` for the texts in buckets that hold more than one group."""
    members = joined_small(bands, groups, "node", "left").select(
        "node", F.coalesce("cluster", "node").alias("cluster"), F.explode("bands").alias("bucket"))
    mixed_buckets = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high")
    return members.join(mixed_buckets.select("bucket", "size"), "bucket")


def small_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of texts in a small bucket and in different groups."""
    small = members.where(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(
        F.collect_list(F.struct("node", "cluster")).alias("texts"))
    every = F.flatten(F.transform("texts", lambda a: F.transform(
        F.filter("texts", lambda b: (b["node"] > a["node"]) & (b["cluster"] != a["cluster"])),
        lambda b: F.struct(a["node"].alias("a"), b["node"].alias("b")))))
    return small.select(F.explode(every).alias("p")).select("p.a", "p.b").distinct()


def block_pairs(members: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` of the texts of large buckets for each pair of blocks to compare, ``task``, on its ``side``.

    A group too large for a block has blocks of its own, which are not compared with each other.
    """
    large = members.where(F.col("size") > SMALL_BUCKET)
    counts = large.groupBy("bucket", "cluster").agg(F.count(F.lit(1)).alias("n"))
    rest = counts.groupBy("bucket").agg(F.sum(F.when(F.col("n") <= BLOCK, F.col("n")).otherwise(0)).alias("rest"))
    alone = F.col("n") > BLOCK
    part = lambda key, n: F.pmod(F.xxhash64(key, F.lit(1)), F.ceil(F.greatest(F.col(n), F.lit(1)) / BLOCK))
    dealt = large.join(counts, ["bucket", "cluster"]).join(rest, "bucket").select(
        "bucket", "node", "cluster", F.when(alone, F.col("cluster")).alias("whole"),
        F.when(alone, part("node", "n")).otherwise(part("cluster", "rest")).alias("part")).withColumn(
        "block", F.xxhash64(F.col("whole").isNull(), "whole", "part")).checkpoint()
    blocks = dealt.select("bucket", "block", "whole").distinct()
    other = blocks.select("bucket", F.col("block").alias("block_b"), F.col("whole").alias("whole_b"))
    tasks = blocks.join(other, "bucket").where("block <= block_b and coalesce(whole != whole_b, true)").select(
        "bucket", F.xxhash64("bucket", "block", "block_b").alias("task"), F.posexplode(F.array("block", "block_b")).alias("side", "block"))
    return dealt.join(tasks, ["bucket", "block"]).select("task", "side", "node", "cluster")


def near_duplicate_groups(docs: DataFrame, text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The texts that have a near duplicate: ``node`` (``xxhash64`` of the text, null as empty) and
    ``cluster``, equal for all texts of a group.

    Texts in a group are linked by similarities of at least ``least``, directly or through others. Equal
    texts are one node, however often they stand. Texts without words are similar to nothing else.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(text_key(text).alias("node"), F.col(text).alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in in_slices(batch["text"]):
                yield pd.DataFrame({"node": batch["node"].iloc[some], "bands": band_hashes(batch["text"].iloc[some].tolist())})

    bands = texts.mapInPandas(sign, "node long, bands array<long>").where("bands is not null").groupBy("node").agg(
        F.first("bands").alias("bands")).checkpoint()

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in in_slices(batch["text"]):
                row, shingle, count = shingle_bags(batch["text"].iloc[some].tolist())
                items = np.repeat((shingle >> U(32)).astype(np.uint32), count)
                bags = np.split(items, np.cumsum(np.bincount(row, count, some.stop - some.start).astype(np.int64))[:-1])
                yield pd.DataFrame({"node": batch["node"].iloc[some], "bag": [b.tobytes() for b in bags]})

    def bags_of(nodes: DataFrame) -> DataFrame:
        return joined_small(texts, nodes.distinct(), "node", "left_semi").mapInPandas(collect, "node long, bag binary").groupBy(
            "node").agg(F.first("bag").alias("bag")).checkpoint()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= least
                     for x, y in zip(batch["bag_a"], batch["bag_b"])]
            yield batch.loc[alike, ["a", "b"]]

    def similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
        with_a = pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
        return with_a.join(bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b").mapInPandas(
            compare, "a long, b long")

    def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["side"] == k] for k in (0, 1)]
        bags = [[np.frombuffer(b, np.uint32) for b in side["bag"]] for side in sides]
        return pd.DataFrame(links_between(*bags, *[side["cluster"].to_numpy() for side in sides], least), columns=["a", "b"], dtype="int64")

    def grouped(links: DataFrame) -> DataFrame:
        ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.xxhash64("a", "b").alias("via"))
        return connected_components(ends.select("node").distinct(), ends)

    pairs = first_pairs(bands).checkpoint()
    groups = grouped(similar(pairs, bags_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))).checkpoint())
    members = open_members(bands, groups).checkpoint()
    bags = bags_of(members.select("node"))
    in_blocks = block_pairs(members).join(bags, "node").groupBy("task").applyInPandas(compare_blocks, "a long, b long")
    # A group's name is its least text, so links between texts and between groups go together.
    known = groups.select(F.col("cluster").alias("a"), F.col("node").alias("b")).where("a < b")
    return grouped(known.unionByName(similar(small_pairs(members), bags)).unionByName(in_blocks).checkpoint())


def text_key(text: str):
    """What tells texts apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def label_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``group_id`` (the least key of the document's group) and ``group_size`` of every document."""
    rows = docs.select(key, text_key(text).alias("node"))
    groups = near_duplicate_groups(docs, text)
    copies = rows.groupBy("node").agg(F.min(key).alias("least"), F.count(F.lit(1)).alias("n"))
    named = copies.join(groups, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    whole = named.groupBy("cluster").agg(F.min("least").alias("group_id"), F.sum("n").alias("group_size")).where("group_size > 1")
    known = named.join(whole, "cluster").select("node", "group_id", "group_size")
    return joined_small(rows, known, "node", "left").select(
        key, F.coalesce("group_id", F.col(key)).alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))


def keep_one_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, equal texts included.

    The one with the least ``key`` stays, whatever the order of the rows; one without a key stays only if none of its
    group has any. It is chosen before texts are moved.
    """
    groups = near_duplicate_groups(docs, text).select(F.col("node").alias("__node"), "cluster")
    keyed = joined_small(docs.withColumn("__node", text_key(text)), groups.withColumnRenamed("cluster", "__cluster"), "__node", "left")
    # Rows that agree in key, text and everything else are the same, so any of them will do.
    hashable = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    place = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.xxhash64(*hashable).alias("row"))
    placed = keyed.withColumn("__cluster", F.coalesce("__cluster", "__node")).withColumn("__place", place)
    first = placed.groupBy("__cluster", "__place").agg(F.count(F.lit(1)).alias("n")).groupBy("__cluster").agg(
        F.min(F.struct("__place", "n")).alias("__first"))
    kept = joined_small(placed, first, "__cluster").where(F.col("__place").eqNullSafe(F.col("__first.__place")))
    once = kept.where("__first.n = 1").unionByName(kept.where("__first.n > 1").dropDuplicates(["__cluster"]))
    return once.select(*docs.columns)
