"""Sharding, source mixing and token shards."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from estrela.llm import mixing, sharding, token_shards
from estrela.llm.text import word_count


def test_shards_follow_their_weights_and_only_the_new_one_gains(spark):
    rows = spark.range(20_000).withColumn("shard", F.lit("clash"))
    placed = sharding.assign_shards(rows, "id", [1.0, 2.0, 1.0, 0.0])
    grown = sharding.assign_shards(placed, "id", [1.0, 2.0, 1.0, 0.0, 1.0], "grown").toPandas()
    assert np.allclose(grown["shard"].value_counts(normalize=True).sort_index(), [0.25, 0.5, 0.25], atol=0.02)
    assert set(grown.loc[grown["shard"] != grown["grown"], "grown"]) == {4}
    with pytest.raises(ValueError):
        sharding.assign_shards(rows, "id", [0.0])


def test_slots_are_gapless_in_every_shard(spark):
    rows = [(i % 7 if i % 5 else None, i % 3) for i in range(400)]  # repeated rows and null keys
    slots = sharding.number_slots(spark.createDataFrame(rows, "key long, shard int"), "shard", "key", rows_per_block=30).toPandas()
    assert len(slots) == 400
    for _, s in slots.groupby("shard")["slot"]:
        assert sorted(s) == list(range(len(s)))


def filled_up(sizes, share, most):
    """Targets by sharing again and again what passes a source's limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, target, open_ = share * sum(sizes.values()), {}, set(sizes)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_share_out_what_sources_cannot_take(spark):
    rng = random.Random(1)
    for _ in range(3):
        sizes = {s: rng.choice([0, 5, 50, 900]) for s in ["b", "a", "Z", "é", None, ""]} | {"big": 400}
        table = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {None if r["__no_source"] else r["__source"]: r["target"] for r in mixing.source_targets(table, (3, 1, 2), 1.5, 2.0).collect()}
        assert got == pytest.approx(filled_up(sizes, 1.5, 2.0))


def test_the_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("a")).when(F.col("id") % 2 == 0, "b").alias("source"),
        F.when(F.col("id") % 50 > 0, F.repeat(F.lit("w "), F.lit(10))).alias("text"), F.lit(7).alias("rate"))
    mixed = mixing.mix_sources(docs, (3, 1, 2), 1.5, 2.0)
    assert mixed.columns == docs.columns
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(word_count("text"))).collect()}
    sizes = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(word_count("text"))).collect()}
    assert taken == pytest.approx(filled_up(sizes, 1.5, 2.0), rel=0.05)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mixed.exceptAll(mixing.mix_sources(docs.repartition(5), (3, 1, 2), 1.5, 2.0)).count() == 0


def test_elias_fano_returns_what_it_was_given():
    rng = np.random.default_rng(2)
    for values in ([], [0], [0, 0, 0], [7], np.cumsum(rng.integers(0, 5000, 3000)), np.cumsum(rng.integers(0, 2, 500))):
        code = token_shards.EliasFano.encode(np.array(values, np.int64))
        assert code.select(np.arange(len(values))).tolist() == list(values)
    ends = np.cumsum(rng.integers(200, 1500, 10_000))
    code = token_shards.EliasFano.encode(ends)
    assert 8 * (len(code.low) + len(code.high)) < 13 * len(ends)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_token_shards_hold_the_tokenizers_ids(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_shards, "BLOCK_IDS", 400)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "  a  b ", "it's\n\nnew \t line ", "été\u00a0 x \u2003y", "a<|endoftext|> b", "\x1c a", "tail  "]
    texts += [" ".join(f"word{i * j % 91}," for j in range(i)) + " \n" * (i % 3) for i in range(60)]
    ids = [None, *(5 * i - 40 for i in range(1, len(texts)))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4)
    token_shards.write_token_shards(docs, str(tmp_path / "ids"), path, 2)
    got = [tuple(r) for r in token_shards.read_token_shards(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()]
    start, expected, tokenizer = 0, [], Tokenizer.from_file(path)
    for i, t in zip(ids, texts):
        found = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(found), zlib.crc32(found.tobytes())))
        start += len(found)
    assert got == expected
