"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near duplicates stays, documents that hold benchmark
passages go, sources are mixed by weight, and every record gets its shard. Each stage takes
``(spark, docs, tables_dir)`` and returns a DataFrame with the columns of ``docs``; the last adds
``shard``. Rows with nulls, empty texts and repeated ids pass through every stage, judged like any
other row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from estrela.session import checkpoint_root, read_table

TOXIC = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
# Words of the mix for each word left after filtering, and how often a document may stand in it.
MIX_SHARE, MOST_COPIES = 1.5, 2.0
SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the classifier, trained on the labelled ones, scores under ``TOXIC``."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model, out="__toxicity").where(F.col("__toxicity") < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal or nearly equal texts."""
    return near_duplicates.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that share no passage with the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the words."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of each record."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``. Each stage's result is stored before the next one reads it."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
