"""Alignment of two tokenizers over the same texts, by sparse products of token-byte incidence matrices.

Row i of an incidence matrix names the bytes of token i. The product of one tokenizer's matrix with the
other's transpose holds, for each pair of tokens, the number of bytes they share. Bytes at which tokens of
both end cut the text into groups; the product of the token-group matrices links all tokens of a group.

Both tokenizers start a new token at a blank after another character, so the matrices are built for
distinct words, many at a time, and texts add up what their words have.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StructType

from estrela.llm.text import least_common_use
from estrela.llm.token_counts import load_model
from estrela.llm.word_encoder import WordEncoder, byte_letters, cut_words, kept_in_worker
from estrela.operators.joins import joined_small
from estrela.session import checkpoint_root

# Words whose alignment a worker process remembers, twice over at most; about 250 MB.
KEPT_WORDS = 250_000
# Bytes of text whose new words are aligned in one product.
BATCH_BYTES = 2_000_000
# Size of the table of common links that is broadcast, and what a link takes of it.
SHARED_BYTES, LINK_BYTES = 32 << 20, 32

ROW, LINKS = "__row", "__links"
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]
# A word's counts travel as one integer, this many bits for each.
COUNT_BITS = 60


@dataclass(frozen=True)
class Csr:
    """A sparse matrix of counts by compressed rows: row i has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> Csr:
        """Row i has the ``lengths[i]`` columns that follow those of row i - 1."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64), int(starts[-1]))

    @classmethod
    def of_places(cls, places: np.ndarray, width: int) -> Csr:
        """Row i has the one column ``places[i]``."""
        return cls(np.arange(len(places) + 1), places, np.ones(len(places), np.int64), width)

    def transpose(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Csr(starts, self.rows()[order], self.values[order], len(self.starts) - 1)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def product_sizes(a: Csr, b: Csr) -> np.ndarray:
    """Entries that each row of a · b has before equal columns are joined."""
    sizes = np.concatenate([[0], np.cumsum(np.diff(b.starts)[a.columns])])
    return sizes[a.starts[1:]] - sizes[a.starts[:-1]]


def product(a: Csr, b: Csr) -> Csr:
    """a · b by Gustavson's rule: row i is the sum of the rows of b that row i of a names."""
    sizes = np.diff(b.starts)[a.columns]
    entry = np.repeat(np.arange(len(sizes)), sizes)
    source = np.arange(len(entry)) + (b.starts[a.columns] - np.cumsum(sizes) + sizes)[entry]
    row, column, value = a.rows()[entry], b.columns[source], a.values[entry] * b.values[source]
    place = row * b.width + column
    if (np.diff(place) < 0).any():
        order = np.argsort(place, kind="stable")
        row, column, value, place = row[order], column[order], value[order], place[order]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    starts = np.concatenate([[0], np.cumsum(np.bincount(row[first], minlength=len(a.starts) - 1))])
    return Csr(starts, column[first], np.add.reduceat(value, first) if len(first) else value, b.width)


@dataclass(frozen=True)
class Aligned:
    """Links between the tokens of two encodings of the same bytes, and the common group of each token."""

    overlaps: Csr  # first's tokens by second's; values are shared bytes
    group_a: np.ndarray
    group_b: np.ndarray
    n_groups: int

    def shared_groups(self) -> tuple[Csr, Csr]:
        """The factors whose ``product`` links each first token to all second tokens of its group."""
        return Csr.of_places(self.group_a, self.n_groups), Csr.of_places(self.group_b, self.n_groups).transpose()


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Aligned:
    """Align two runs of tokens, given by their lengths in bytes, that cover the same bytes."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    overlaps = product(Csr.of_runs(lengths_a), Csr.of_runs(lengths_b).transpose())
    return Aligned(overlaps, np.searchsorted(common, ends_a), np.searchsorted(common, ends_b), len(common))


class WordAligner:
    """Aligns a byte-level BPE tokenizer file with a sentencepiece model, each word once."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.a, self.b = WordEncoder(byte_bpe, plain=True), load_model(pieces)
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * self.a.tokenizer.get_vocab_size()
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token)
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        self.digits = np.array([str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))], object)
        self.known, self.older = {}, {}

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def learn(self, words: set[str]) -> None:
        """Have the alignment of all ``words`` in ``known``; of the others some may go."""
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        new = []
        for word in words.difference(self.known):
            found = self.older.get(word, self)
            if found is self:
                new.append(word)
            else:
                self.known[word] = found
        if new:
            self._align(new)

    def _align(self, words: list[str]) -> None:
        encoded = [self.a.encode_word(" " + word) for word in words]
        pieces = self.b.encode(words, num_threads=1)
        texts = [(" " + word).encode() for word in words]
        a = np.frombuffer(b"".join(encoded), self.a.type)
        b = np.fromiter(chain.from_iterable(pieces), np.int64)
        if not b"".join(texts) == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)):
            # Some word reads differently in one vocabulary. It has no alignment, and neither has a text with it.
            same = [t == b"".join(self.bytes_b[i] for i in p) == b"".join(self.bytes_a[i] for i in np.frombuffer(e, self.a.type))
                    for t, e, p in zip(texts, encoded, pieces, strict=True)]
            self.known.update((word, None) for word, s in zip(words, same, strict=True) if not s)
            words = [word for word, s in zip(words, same, strict=True) if s]
            if words:
                self._align(words)
            return

        found = align(self.lengths_a[a], self.lengths_b[b])
        # Words end where groups do, so their tokens, groups and links follow each other word by word.
        in_a = np.array([len(e) for e in encoded]) // self.a.type.itemsize
        in_b = np.array([len(p) for p in pieces])
        last_a, last_b = np.cumsum(in_a), np.cumsum(in_b)
        groups = found.group_b[last_b - 1] + 1
        links = found.overlaps.starts[last_a]
        shared = np.cumsum(product_sizes(*found.shared_groups()))[last_a - 1]
        counts = zip(*(c.tolist() for c in (in_a, in_b, *(np.diff(c, prepend=0) for c in (groups, links, shared)))))
        pairs = (a[found.overlaps.rows()].astype(np.int64) * len(self.bytes_b) + b[found.overlaps.columns]).tobytes()
        cuts = [0, *(links * 8).tolist()]
        for word, numbers, text, start, end in zip(words, counts, self._groups(found, a, b, last_b), cuts, cuts[1:]):
            packed = sum(n << COUNT_BITS * i for i, n in enumerate(numbers))
            self.known[word] = packed, text, pairs[start:end]

    def _groups(self, found: Aligned, a: np.ndarray, b: np.ndarray, last_b: np.ndarray) -> list[str]:
        """For each word its groups as ``a1,a2|b1;a3|b2,b3``."""
        n_a, n_b = (np.bincount(g, minlength=found.n_groups) for g in (found.group_a, found.group_b))
        place_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[found.group_a]
        place_b = np.arange(len(b)) + np.cumsum(n_a)[found.group_b]
        parts = np.full((len(a) + len(b), 2), ",", object)
        parts[place_a, 0], parts[place_b, 0] = self.digits[a], self.digits[b]
        parts[place_a[np.cumsum(n_a) - 1], 1] = "|"
        parts[place_b[np.cumsum(n_b) - 1], 1] = ";"
        parts[place_b[last_b - 1], 1] = "\n"
        return "".join(parts.ravel().tolist()).splitlines()


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str, text: str = "text", shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """How two tokenizers split each whole text, and how usual their differences are in all of ``docs``.

    ``byte_bpe`` is the file of a byte-level BPE tokenizer (A) and ``pieces`` that of a sentencepiece model (B), both
    readable where tasks run. A encodes the text after one blank, as B does by itself. Every row of ``docs`` comes
    back without its text and with new columns:

    - ``n_a``, ``n_b``: tokens; ``n_groups``: stretches between bytes at which tokens of both end
    - ``n_links``: pairs of an A and a B token that share bytes; ``n_group_links``: pairs that share a group
    - ``n_best``: links whose pair of ids is in more documents than any other pair of that A id, or as many
    - ``count_sum``: sum over links of the number of documents that have such a link
    - ``groups_sha256``: digest of the groups, written as ``a1,a2|b1;a3|b2,b3``

    Texts that are null or empty, or that B spells differently (those with U+2581), have 0 everywhere and an empty digest.
    Rows are told apart by their place, so repeated rows and null keys are kept; clashing columns are replaced.
    """
    spark = docs.sparkSession
    home = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4()}"
    new = [*COUNTS, "n_best", "count_sum", "groups_sha256"]
    kept = [f for f in docs.schema.fields if f.name != text and f.name not in new]
    names = [f.name for f in kept]
    width = load_model(pieces).get_piece_size()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_in_worker(f"{byte_bpe} {pieces}", lambda: WordAligner(byte_bpe, pieces))
        row = TaskContext.get().partitionId() << 33

        def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1).tolist(), len(batch)]
            yield from (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i)

        for batch in chain.from_iterable(map(parts, batches)):
            words = [cut_words(" " + t) if t else [] for t in batch.column(text).to_pylist()]
            for w in words:
                w[:1] = [first[1:] for first in w[:1]]
            aligner.learn(set(chain.from_iterable(words)))
            counts, digests, pairs, times = [], [], [], []
            for w in words:
                found = list(map(aligner.known.__getitem__, w))
                packed, groups, links = zip(*found) if found and None not in found else ((), (), ())
                total = sum(packed)
                counts.append([total >> COUNT_BITS * i & (1 << COUNT_BITS) - 1 for i in range(len(COUNTS))])
                digests.append(sha256(";".join(groups).encode()).hexdigest() if groups else "")
                pair, n = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
                pairs.append(pair)
                times.append(n.astype(np.int32))
            offsets = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(np.arange(row, row + len(words))),
                 *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(digests),
                 pa.MapArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times)))],
                [*names, ROW, *COUNTS, "groups_sha256", LINKS])
            row += len(words)

    schema = StructType([*kept]).add(ROW, "long")
    for c in COUNTS:
        schema = schema.add(c, "long")
    schema = schema.add("groups_sha256", "string").add(LINKS, MapType(LongType(), IntegerType()))
    docs.select(*names, text).mapInArrow(measure, schema).write.option("compression", "zstd").parquet(f"{home}/documents")
    stored = spark.read.parquet(f"{home}/documents")

    links = stored.select(ROW, F.explode(LINKS).alias("pair", "times"))
    uses = links.groupBy("pair").agg(F.count(F.lit(1)).alias("uses")).withColumn("a", F.floor(F.col("pair") / width))
    uses.write.parquet(f"{home}/uses")
    uses = spark.read.parquet(f"{home}/uses")
    most = uses.groupBy("a").agg(F.max("uses").alias("most"))  # no more rows than A has tokens
    table = joined_small(uses, most, "a").select("pair", "uses", (F.col("uses") == F.col("most")).cast("int").alias("best"))

    least = least_common_use(uses, F.lit(LINK_BYTES), shared_bytes)
    common, others = F.broadcast(table.where(F.col("uses") >= least)), table.where(F.col("uses") < least)

    def totals(found: DataFrame) -> DataFrame:
        return found.groupBy(ROW).agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("uses")).alias("count_sum"))

    found = totals(links.join(common, "pair"))
    if others.limit(1).count():
        rest = links.join(common, "pair", "left_anti").join(others, "pair")
        found = found.unionByName(totals(rest)).groupBy(ROW).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return stored.drop(LINKS).join(found, ROW, "left").select(
        *[F.col(f"`{n}`") for n in names], *COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
