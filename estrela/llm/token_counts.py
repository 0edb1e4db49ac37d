"""Token counts of whole texts, from a table of distinct words that is tokenized once.

A sentencepiece model whose pieces hold blanks only at their start never joins text across a blank that
follows another character. Cut there, a text falls into words whose pieces add up to its own. Each
distinct word of the corpus is therefore tokenized once, and documents look up its number of pieces:
the commonest words in a dictionary of limited size that every task gets, the others by a join.
No token ids of documents are ever made.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructType

from estrela.llm.text import least_common_use
from estrela.operators.joins import skew_safe_join
from estrela.session import checkpoint_root

# Where texts are cut: at a blank after any other character. The blank itself belongs to the next word.
CUT = "(?<=[^ ]) "
# Size of the dictionary of common words, counted as their bytes and ENTRY_BYTES for each.
SHARED_BYTES = 16 << 20
ENTRY_BYTES = 16

ROW, KNOWN, RARE = "__row", "__known", "__rare"


def load_model(path: str):
    """The sentencepiece model at ``path``; one that changes texts or joins words is refused."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    mark = "▁"
    if any(mark in model.id_to_piece(i).lstrip(mark) for i in range(model.get_piece_size())):
        raise ValueError(f"{path}: some pieces reach over the end of a word")
    if "".join(model.encode(" a  ﬁ ", out_type=str)) != " a  ﬁ ".replace(" ", mark).join([mark, ""]):
        raise ValueError(f"{path}: the model rewrites texts before it splits them")
    return model


def _count_pieces(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        # An empty word is a blank that ends a text, which the model would not count by itself.
        blank = len(model.encode("a ")) - len(model.encode("a"))
        for batch in batches:
            words = batch.column("word").to_pylist()
            pieces = [len(ids) if word else blank for word, ids in zip(words, model.encode(words, num_threads=1), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], ["word", "uses", "pieces"])

    return run


def count_tokens(docs: DataFrame, model: str, text: str = "text", shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Every row of ``docs`` without its text, and ``n_tokens``, the number of tokens of the whole text.

    ``model`` is the file of a sentencepiece model, readable where tasks run; begin and end marks are not
    counted. A null or empty text has 0 tokens. Rows are told apart by their place, so repeated rows, null
    keys and any other columns come back as they are; a column called ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    home = f"{checkpoint_root(spark)}/token-counts-{uuid.uuid4()}"
    words = docs.where(F.col(text) != "").select(F.explode(F.split(F.col(text), CUT)).alias("word"))
    words.groupBy("word").agg(F.count(F.lit(1)).alias("uses")).mapInArrow(
        _count_pieces(model), "word string, uses long, pieces long").write.parquet(f"{home}/words")
    table = spark.read.parquet(f"{home}/words")

    least = least_common_use(table, F.octet_length("word") + ENTRY_BYTES, shared_bytes)
    common = table.where(F.col("uses") >= least).select("word", "pieces").toArrow().to_pydict()
    shared = spark.sparkContext.broadcast(dict(zip(common["word"], common["pieces"], strict=True)))

    kept = [f for f in docs.schema.fields if f.name not in (text, "n_tokens")]
    names = [f.name for f in kept]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, cut = shared.value, re.compile(CUT)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            known, rare = [], []
            for value in batch.column(text):
                whole = value.as_py() or ""
                plain = "  " not in whole and not whole.startswith(" ")
                uses = Counter(whole.split(" ") if plain else cut.split(whole)) if whole else {}
                known.append(sum(n * pieces.get(word, 0) for word, n in uses.items()))
                rare.append([(word, n) for word, n in uses.items() if word not in pieces])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(range(row, row + len(known)), pa.int64()), pa.array(known, pa.int64()),
                 pa.array(rare, pa.map_(pa.string(), pa.int64()))], [*names, ROW, KNOWN, RARE])
            row += len(known)

    schema = StructType(kept).add(ROW, "long").add(KNOWN, "long").add(RARE, MapType(StringType(), LongType()))
    docs.select(*names, text).mapInArrow(add_up, schema).write.parquet(f"{home}/documents")
    stored = spark.read.parquet(f"{home}/documents")

    # Common words are settled, so a word that many rows still ask for is one too long for the dictionary.
    total = table.agg(F.sum("uses")).first()[0] or 0
    hot = [r.word for r in table.where((F.col("uses") < least) & (F.col("uses") * 100 > total)).select("word").collect()] \
        if least * 100 > total else []
    asked = stored.select(ROW, F.explode(RARE).alias("word", "n"))
    found = skew_safe_join(asked, table.select("word", "pieces"), "word", "inner", hot=hot).groupBy(ROW).agg(
        F.sum(F.col("n") * F.col("pieces")).alias("more"))
    return stored.join(found, ROW, "left").select(*[F.col(f"`{n}`") for n in names],
                                                  (F.col(KNOWN) + F.coalesce("more", F.lit(0))).alias("n_tokens"))
