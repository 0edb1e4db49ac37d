"""Each stage of the corpus pipeline on whole tables with rows added for the test, and published columns against plain Python."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from estrela.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """The documents, with odd rows and a column whose name an operator might use."""
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (900001, "", "xx", None, 0), (900002, None, None, "s", 0),
                                 (900003, "word", None, None, 4), (900003, "word", None, None, 4)], table.schema)
    return table.unionByName(odd).withColumn("score", F.lit("mine")).cache()


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark, sf01, docs):
    """With about 400 labels the classifier knows most toxic wordings, not all."""
    whole = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("score", F.lit("mine")).unionByName(docs.where("doc_id is null or doc_id > 900000"))
    left = corpus_pipeline.drop_toxic(spark, whole, sf01)
    stays = ids(left)
    assert left.columns == whole.columns and not stays - ids(whole)
    assert {None, 900001, 900002, 900003} <= set(stays) and stays[900003] == 2
    labels = spark.read.parquet(f"{sf01}/labels.parquet").join(whole.select("doc_id").distinct(), "doc_id").collect()
    toxic, clean = ([stays[r.doc_id] > 0 for r in labels if r.toxic == kind] for kind in (1, 0))
    assert sum(toxic) <= 0.15 * len(toxic) and sum(clean) >= 0.97 * len(clean)


def test_one_of_each_group_of_copies_stays(spark, sf001, docs):
    long = docs.where("length(text) > 400 and doc_id < 900000").orderBy("doc_id").limit(5)
    copies = long.withColumn("doc_id", F.col("doc_id") + 1_000_000).unionByName(
        long.withColumn("doc_id", F.col("doc_id") + 2_000_000).withColumn("text", F.concat("text", F.lit(" end"))))
    left = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(copies), sf001)
    assert left.columns == docs.columns
    assert ids(left) == ids(corpus_pipeline.drop_near_duplicates(spark, docs, sf001))
    assert ids(left)[900003] == 1


def test_benchmark_passages_go(spark, sf001, docs):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 60").orderBy("item_id").first().text
    leak = docs.where("doc_id = 900001").withColumn("doc_id", F.lit(900009).cast("long")).withColumn("text", F.lit(f"Before it. {item} And after."))
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs.unionByName(leak), sf001)
    assert left.columns == docs.columns
    assert ids(left) == ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001))
    assert not {None, 900001, 900002, 900003} - set(ids(left)) and ids(left)[900003] == 2


def test_mix_and_shards(spark, sf001, docs):
    mix = corpus_pipeline.mix_sources(spark, docs, sf001)
    assert mix.columns == docs.columns and ids(mix) == ids(corpus_pipeline.mix_sources(spark, docs.repartition(7), sf001))
    assert all(n <= 2 * ids(docs)[d] for d, n in ids(mix).items())
    placed = corpus_pipeline.assign_shards(spark, mix, sf001)
    assert placed.columns == [*docs.columns, "shard"] and ids(placed) == ids(mix)
    assert placed.where("shard is null or shard not between 0 and 23").count() == 0
    assert placed.where("doc_id is not null").groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_published_sizes_and_checksums(spark, data_root):
    tables = f"{data_root}/odd"
    texts = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect():
        texts[r.doc_id].append(r.text or "")
    sharded, slots = defaultdict(list), defaultdict(list)
    for r in jobs.shard_documents(spark, tables).collect():
        sharded[r.doc_id].append((r.size, r.text_crc32))
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    raw = {d: [t.encode() for t in ts] for d, ts in texts.items()}
    assert {d: sorted(v) for d, v in sharded.items()} == {d: sorted((len(t) + 8, zlib.crc32(t)) for t in ts) for d, ts in raw.items()}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    judged, taken = defaultdict(list), defaultdict(list)
    for r in jobs.judge_quality(spark, tables).collect():
        judged[r.doc_id].append(r.n_words)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.kept and r.base_failed)
    for r in jobs.mix_documents(spark, tables).collect():
        taken[r.doc_id].append(r.size)
        assert r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size
    words = {d: sorted(len(WORD.findall(t)) for t in ts) for d, ts in texts.items()}
    assert {d: sorted(v) for d, v in judged.items()} == words == {d: sorted(v) for d, v in taken.items()}
