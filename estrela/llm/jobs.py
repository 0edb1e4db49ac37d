"""The corpus operators applied to the tables of a folder: functions of ``(spark, tables_dir)``.

Each reads whole tables (``documents``, ``labels``, ``pages``, ``benchmark``) and returns one row per
document, page or finding, carrying its id.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm import alignment, decontamination, mixing, near_duplicates, quality, sharding, substring_dedup, suffix_dedup, token_counts, token_shards, toxicity, url_filter, whitening
from estrela.llm.text import word_count
from estrela.session import checkpoint_root, read_table

SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)
END_OF_TEXT = 2
CONTEXT_TOKENS = 4096


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, fixed minimum demands, and the learnt rules' verdict."""
    checkpoint_root(spark)
    statistics = quality.with_statistics(read_table(spark, tables_dir, "documents")).checkpoint()
    rules = quality.train_quality(statistics, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (quality.verdict(rules) == 0)).alias("kept"), quality.verdict(rules).alias("rule"))


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to byte strings that stand elsewhere too, with a digest of the rest."""
    left = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to passages of earlier documents, with a digest of the rest."""
    left = substring_dedup.remove_known_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)
    grown = sharding.assign_shards(placed, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    return sharding.number_slots(grown, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document written as blocks, and each document as read back from them."""
    path = f"{checkpoint_root(spark)}/token-shards-{uuid.uuid4()}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_shards.write_token_shards(read_table(spark, tables_dir, "documents"), path, tokenizer, END_OF_TEXT)
    return token_shards.read_token_shards(spark, path)


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, alone or not."""
    return near_duplicates.label_groups(read_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the four fifths of the labels that are not held out."""
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 5 == 0
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.where(~held_out("doc_id")))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, out="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with how much of each item they hold."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    targets = mixing.source_targets(docs, SOURCE_WEIGHTS, share=1.5, most=2.0)
    return mixing.with_copies(docs, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training context."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the four leading whitened components of the distinct ones."""
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), components=4)
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How differently two tokenizers split every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokenizers(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
