"""Order-independent fingerprints of a table's content.

A row is written as one unambiguous text, hashed to a 60-bit number, and the numbers are added up modulo 2^60. A
lost, doubled or changed row changes the sum; the order of rows and how they are spread does not. The text form
is plain enough to be rebuilt by any other system that holds a copy.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

MODULUS = 1 << 60


@F.pandas_udf(LongType())
def _double_bits(values: pd.Series) -> pd.Series:
    # Adding 0 turns -0 into 0, which Spark takes for equal.
    return pd.Series((values.to_numpy("float64") + 0.0).view("int64"))


def row_text(df: DataFrame) -> Column:
    """All values in column order: '-' for null, else the length in UTF-8 bytes, ':' and the value.

    A double is written as the 16 hex digits of its bits, everything else as Spark casts it to text.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        value = F.lower(F.lpad(F.hex(_double_bits(c)), 16, "0")) if isinstance(field.dataType, DoubleType) else c.cast("string")
        parts.append(F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.concat(*parts)


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``fingerprint``, the sum over all rows of the first 15 hex digits of their text's MD5."""
    number = F.conv(F.substring(F.md5(row_text(df).cast("binary")), 1, 15), 16, 10).cast("decimal(20,0)")
    return df.select(number.alias("number")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.coalesce(F.sum("number"), F.lit(0)) % F.lit(MODULUS)).cast("long").alias("fingerprint"))
