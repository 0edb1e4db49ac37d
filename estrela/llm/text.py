"""What counts as a word, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII white space only: space, tab, line feed, vertical tab, form feed, return.
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in the column ``text`` (0 for null), computed in the JVM."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def byte_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes; ``bytes.split`` separates on exactly those six characters."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def least_common_use(counted: DataFrame, size: Column, limit: int, uses: str = "uses") -> int:
    """The least power of two such that all rows used at least so often have at most ``limit`` for their sizes' sum.

    It tells which rows of a counted vocabulary may be broadcast. Where even the most used rows are too
    large, it exceeds every count, so nothing may.
    """
    power = F.length(F.bin(uses)) - 1
    sizes = {r["power"]: r["size"] for r in counted.groupBy(power.alias("power")).agg(F.sum(size).alias("size")).collect()}
    least, taken = 62, 0
    for p in sorted(sizes, reverse=True):
        taken += sizes[p]
        if taken > limit:
            break
        least = p
    return 1 << least
