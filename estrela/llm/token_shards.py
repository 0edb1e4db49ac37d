"""Token ids of a corpus as one long array, with document boundaries in Elias-Fano code.

The ids of all documents stand one after another in the order of their keys. The file is a table of
blocks, numbered within the part that a task wrote: each row holds the ids of a run of documents as little-endian integers of two or four bytes,
and where each document ends. An end costs about 2 + log2(mean document length) bits instead of 64,
and ``select`` reads any of them without unpacking the rest.

Blocks are ordinary rows of a Parquet table: Spark's writer commits them, so a lost executor's tasks
are simply run again, and any storage that Spark writes to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.llm.word_encoder import WordEncoder, kept_in_worker
from estrela.operators.joins import joined_small

# A block closes once it holds so many ids.
BLOCK_IDS = 1_000_000
BLOCK_SCHEMA = "part int, block int, keys binary, n_keyless int, n_docs int, n_ids long, width int, ids binary, low_bits int, low binary, high binary"


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of ``n`` integers in near-minimal space.

    The lowest ``low_bits`` bits of each value are packed one after another in ``low``. The rest is
    in ``high``: value i sets bit (value >> low_bits) + i.
    """

    n: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(int(values[-1] // n).bit_length() - 1, 0) if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(int(values[-1] >> low_bits) + n if n else 0, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def select(self, wanted: np.ndarray) -> np.ndarray:
        """The values at the positions ``wanted``."""
        wanted = np.asarray(wanted, np.int64)
        bits = np.frombuffer(self.high, np.uint8)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])  # one count per byte
        byte = np.searchsorted(before, wanted, side="right") - 1
        ones = np.cumsum((bits[byte][:, None] >> np.arange(8)) & 1, axis=1)
        place = byte * 8 + (ones <= (wanted - before[byte])[:, None]).sum(1)
        at = wanted[:, None] * self.low_bits + np.arange(self.low_bits)
        packed = np.frombuffer(self.low, np.uint8)
        low = (((packed[at >> 3] >> (at & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(1)
        return ((place - wanted) << self.low_bits) | low


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize every whole text and write the blocks to ``path``, in ascending order of ``key``.

    ``tokenizer`` is the file of a byte-level BPE tokenizer and must be readable where tasks run.
    ``end_id`` closes each document; a null or empty text has that id alone. Keys are integers; documents
    without one come first, and rows with equal keys stay next to each other.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_in_worker(tokenizer, lambda: WordEncoder(tokenizer))
        end = np.array([end_id], encoder.type).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        keys, parts, size, keyless = [], [], 0, 0

        def block() -> pd.DataFrame:
            ends = EliasFano.encode(np.cumsum([len(p) // encoder.type.itemsize for p in parts]))
            return pd.DataFrame([(part, number, np.array(keys, "<i8").tobytes(), keyless, len(keys), size, encoder.type.itemsize,
                                  b"".join(parts), ends.low_bits, ends.low, ends.high)],
                                columns=["part", "block", "keys", "n_keyless", "n_docs", "n_ids", "width", "ids", "low_bits", "low", "high"])

        for batch in batches:
            for k, missing, words in zip(batch["key"], batch["missing"], batch["text"], strict=True):
                keys.append(k)
                keyless += missing
                parts.append(encoder.encode(words or "") + end)
                size += len(parts[-1]) // encoder.type.itemsize
                if size >= BLOCK_IDS:
                    yield block()
                    keys, parts, size, keyless, number = [], [], 0, 0, number + 1
        if keys:
            yield block()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col(key).isNull().alias("missing"), F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("key"), F.col(text).alias("text"))
    order = [F.desc("missing"), F.asc("key")]
    ordered = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.mode("error").parquet(path)


def read_token_shards(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document in the blocks at ``path``, read from the ids and boundaries stored there.

    Columns: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the
    checksum of its ids as unsigned 32-bit little-endian integers.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ends = EliasFano(b.n_docs, b.low_bits, b.low, b.high).select(np.arange(b.n_docs))
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b.ids, f"<u{b.width}").astype("<u4")
                keys = pd.array(np.frombuffer(b.keys, "<i8"), "Int64")
                keys[:b.n_keyless] = pd.NA
                yield pd.DataFrame({
                    "part": b.part, "block": b.block, key: keys, "begin": begins,
                    "n_tokens": ends - begins,
                    "ids_crc32": [zlib.crc32(ids[i:j]) for i, j in zip(begins, ends, strict=True)]})

    blocks = spark.read.parquet(path)
    earlier = (Window.unboundedPreceding, -1)
    # Parts are as many as the writing tasks; blocks are added up within their part only.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before_part"))
    within = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0))
    starts = blocks.select("part", "block", within.alias("before")).join(parts, "part").select(
        "part", "block", (F.col("before_part") + F.col("before")).alias("before"))
    found = blocks.mapInPandas(documents, f"part int, block int, `{key}` long, begin long, n_tokens long, ids_crc32 long")
    return joined_small(found, starts, ["part", "block"]).select(
        key, (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
