"""Portuguese calendar attributes derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month names, January to December.
MONTHS_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]
# Weekday names, Sunday to Saturday.
WEEKDAYS_PT = [
    "Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira", "Sábado",
]
# Ordinal sign (U+00BA) that ends the period labels, as in 'Bim 1º'.
ORDINAL = "º"

CALENDAR_COLUMNS = [
    "data", "dia", "numero_mes", "nome_mes", "ano", "nome_dia_semana", "semana_do_ano",
    "bimestre", "trimestre", "semestre", "data_formatada", "ano_mes", "chave_ano_mes",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pick(names: list[str], index: Column) -> Column:
    """The 1-based ``index``-th name; null index gives null (guarded, so it never wraps around)."""
    return F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), index))


def month_name(d: Column | str) -> Column:
    return _pick(MONTHS_PT, F.month(_col(d)))


def weekday_name(d: Column | str) -> Column:
    """Weekday name; Spark's ``dayofweek`` counts Sunday as 1."""
    return _pick(WEEKDAYS_PT, F.dayofweek(_col(d)))


def _label(prefix: str, n: Column) -> Column:
    return F.concat(F.lit(prefix + " "), n.cast("string"), F.lit(ORDINAL))


def bimester_label(d: Column | str) -> Column:
    return _label("Bim", F.floor((F.month(_col(d)) + 1) / 2).cast("int"))


def quarter_label(d: Column | str) -> Column:
    return _label("Tri", F.quarter(_col(d)))


def semester_label(d: Column | str) -> Column:
    return _label("Sem", F.floor((F.month(_col(d)) + 5) / 6).cast("int"))


def year_month(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def calendar_columns(d: Column | str) -> list[Column]:
    """The thirteen calendar columns for date ``d``; the ISO week is paired with the calendar year."""
    d = _col(d)
    return [
        d.alias("data"),
        F.dayofmonth(d).alias("dia"),
        F.lpad(F.month(d).cast("string"), 2, "0").alias("numero_mes"),
        month_name(d).alias("nome_mes"),
        F.year(d).alias("ano"),
        weekday_name(d).alias("nome_dia_semana"),
        F.weekofyear(d).alias("semana_do_ano"),
        bimester_label(d).alias("bimestre"),
        quarter_label(d).alias("trimestre"),
        semester_label(d).alias("semestre"),
        F.date_format(d, "yyyy-MM-dd").alias("data_formatada"),
        year_month(d).alias("ano_mes"),
        year_month(d).alias("chave_ano_mes"),
    ]


def calendar_attributes(df: DataFrame, date_col: str = "data") -> DataFrame:
    """One calendar row per input row, from the date in ``date_col``."""
    return df.select(*calendar_columns(date_col))
