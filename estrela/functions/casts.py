"""Guarded casts from landed text to typed columns.

Spark's ANSI casts are close to what the warehouse needs but accept more: ``'2020'`` as a date,
``' 12 '`` as an int and ``'1.5d'`` as a double. Every cast here first checks the text against an
explicit pattern, then casts with ``try_cast`` (which also catches overflow and impossible days
such as ``2023-02-29``). Three policies share those checks:

- ``strict_cast``: a non-null value that does not fit fails the job, naming the column and value.
- ``lenient_cast``: such a value becomes null.
- ``cast_problem``: a boolean column telling whether a non-null value does not fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted text forms of the typed award columns. \z is the very end: $ would let a line break through.
INT_PATTERN = r"^-?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

PATTERNS = {"int": INT_PATTERN, "bigint": INT_PATTERN, "double": NUMBER_PATTERN, "date": DATE_PATTERN}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fits(c: Column | str, to_type: str) -> Column:
    """True when the non-null text ``c`` is a valid ``to_type`` value; null when ``c`` is null."""
    c = _col(c)
    if to_type == "string":
        return F.lit(True)
    return c.rlike(PATTERNS[to_type]) & c.try_cast(to_type).isNotNull()


def lenient_cast(c: Column | str, to_type: str) -> Column:
    """Cast text to ``to_type``; values that do not fit become null."""
    c = _col(c)
    if to_type == "string":
        return c.cast("string")
    return F.when(c.rlike(PATTERNS[to_type]), c.try_cast(to_type))


def strict_cast(c: Column | str, to_type: str, name: str) -> Column:
    """Cast text to ``to_type``; a non-null value that does not fit raises an error naming ``name``."""
    c = _col(c)
    if to_type == "string":
        return c.cast("string")
    typed = c.try_cast(to_type)
    error = F.raise_error(
        F.concat(F.lit(f"column {name} holds a value that is not a valid {to_type}: '"), c, F.lit("'"))
    )
    return F.when(c.isNull(), F.lit(None).cast(to_type)).when(
        c.rlike(PATTERNS[to_type]) & typed.isNotNull(), typed
    ).otherwise(error.cast(to_type))


def cast_problem(c: Column | str, to_type: str) -> Column:
    """True when ``c`` is non-null and does not fit ``to_type``."""
    c = _col(c)
    if to_type == "string":
        return F.lit(False)
    return c.isNotNull() & ~F.coalesce(fits(c, to_type), F.lit(False))


@dataclass(frozen=True)
class Field:
    """One output column of a conformed table: where it comes from and its type."""

    source: str
    target: str
    type: str = "string"


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Fail, naming the first one, when ``df`` lacks any of ``names``."""
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise ValueError(f"input column {name!r} is missing; found {sorted(present)}")


def conform(df: DataFrame, fields: list[Field], on_error: str = "fail") -> DataFrame:
    """Select, rename and cast in one projection; extra input columns are dropped.

    ``on_error='fail'`` raises on the first value that does not cast; ``'null'`` turns it into null.
    """
    require_columns(df, [f.source for f in fields])
    if on_error == "fail":
        cols = [strict_cast(f.source, f.type, f.source).alias(f.target) for f in fields]
    elif on_error == "null":
        cols = [lenient_cast(f.source, f.type).alias(f.target) for f in fields]
    else:
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    return df.select(*cols)


def failing_columns(fields: list[Field]) -> Column:
    """Array of the source names of typed fields whose non-null value does not cast, in field order."""
    checks = [F.when(cast_problem(f.source, f.type), F.lit(f.source)) for f in fields if f.type != "string"]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())
