"""Warehouse models on small hand-made award rows with the awkward cases spelled out."""

import datetime as dt

import pytest

from estrela.functions.calendar_labels import calendar_attributes
from estrela.functions.text import fold_name, slugify, title_case
from estrela.plans import models

TEXT_SCHEMA = ", ".join(f"{c} string" for c in models.AWARD_TEXT_COLUMNS)

# Made-up award rows for the test, with repeated ids, nulls, empty names and accented names.
EDGE_ROWS = [
    ("1", "2023", "PUC-MG", "PONTIFÍCIA UNIVERSIDADE", "BIC/JR", "10", "Zélia", "1200.50", "2024-02-27"),
    ("2", "2023", "UFMG", "UNIVERSIDADE FEDERAL", "PAPG", "10", "Álvaro", "800", "2024-03-02"),
    ("2", "2024", "CEFET/MG", "CENTRO FEDERAL", "PAPG", "10", "ana", "1e3", "2024-02-29"),
    ("3", "2024", None, None, None, "11", "", None, None),
    ("3", "2024", "UEMG", "UNIVERSIDADE DO ESTADO", "PAPG", None, "Bruno", "0", "2024-02-27"),
    (None, "2024", "UFV", None, None, "12", "Carla", "50", "2024-02-28"),
]


@pytest.fixture
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, TEXT_SCHEMA)


def test_silver_and_fact_keep_every_row(edge):
    silver = models.silver_awards(edge)
    assert silver.count() == 6
    assert models.fact_awards(silver).count() == 6
    amounts = sorted(r.valortotalprevisto for r in silver.collect() if r.valortotalprevisto is not None)
    assert amounts == [0.0, 50.0, 800.0, 1000.0, 1200.5]


def test_holders_use_collation_not_code_points(edge):
    got = sorted(tuple(r) for r in models.dim_holders(models.silver_awards(edge)).collect())
    assert got == [("10", "Álvaro"), ("12", "Carla")]


def test_institutions_null_key_wins_and_title_case(edge):
    got = sorted(tuple(r) for r in models.dim_institutions(models.silver_awards(edge)).collect())
    assert got == [
        ("1", "Puc-Mg", "Pontifícia Universidade", "Bic/Jr"),
        ("2", "Ufmg", "Universidade Federal", "Papg"),
        ("3", None, None, None),
    ]


def test_calendar_spans_the_dates(edge):
    days = [r.data for r in models.dim_calendar(models.silver_awards(edge)).orderBy("data").collect()]
    assert days == [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(5)]


def test_calendar_empty_input(spark):
    empty = spark.createDataFrame([(None,) * 9], TEXT_SCHEMA)
    assert models.dim_calendar(models.silver_awards(empty)).count() == 0


@pytest.mark.parametrize("column,value", [
    ("ano", "x"), ("ano", "3000000000"), ("ano", ""), ("ano", "2023.0"), ("ano", " 2023"),
    ("valortotalprevisto", "1234,56"), ("valortotalprevisto", "R$ 900,00"), ("valortotalprevisto", "1.5d"),
    ("datadisponibilizacao", "2023-02-29"), ("datadisponibilizacao", "2020"), ("datadisponibilizacao", "31/12/2024"),
])
def test_strict_casts_fail(spark, column, value):
    row = dict(zip(models.AWARD_TEXT_COLUMNS, EDGE_ROWS[0]))
    row[column] = value
    df = spark.createDataFrame([tuple(row[c] for c in models.AWARD_TEXT_COLUMNS)], TEXT_SCHEMA)
    with pytest.raises(Exception, match=f"column {column}"):
        models.silver_awards(df).collect()


def test_missing_column_is_named(edge):
    with pytest.raises(ValueError, match="_id"):
        models.silver_awards(edge.drop("_id"))


CALENDAR_EXPECTED = [
    (dt.date(2021, 1, 1), 1, "01", "Janeiro", 2021, "Sexta-feira", 53, "Bim 1º", "Tri 1º", "Sem 1º", "2021-01"),
    (dt.date(2024, 2, 29), 29, "02", "Fevereiro", 2024, "Quinta-feira", 9, "Bim 1º", "Tri 1º", "Sem 1º", "2024-02"),
    (dt.date(2024, 3, 2), 2, "03", "Março", 2024, "Sábado", 9, "Bim 2º", "Tri 1º", "Sem 1º", "2024-03"),
    (dt.date(2024, 7, 7), 7, "07", "Julho", 2024, "Domingo", 27, "Bim 4º", "Tri 3º", "Sem 2º", "2024-07"),
    (dt.date(2024, 12, 30), 30, "12", "Dezembro", 2024, "Segunda-feira", 1, "Bim 6º", "Tri 4º", "Sem 2º", "2024-12"),
]


def test_calendar_labels(spark):
    days = spark.createDataFrame([(r[0],) for r in CALENDAR_EXPECTED], "data date")
    got = {r.data: r for r in calendar_attributes(days).collect()}
    for exp in CALENDAR_EXPECTED:
        r = got[exp[0]]
        assert (r.data, r.dia, r.numero_mes, r.nome_mes, r.ano, r.nome_dia_semana, r.semana_do_ano,
                r.bimestre, r.trimestre, r.semestre, r.ano_mes) == exp
        assert r.data_formatada == exp[0].isoformat() and r.chave_ano_mes == r.ano_mes


@pytest.mark.parametrize("raw,titled", [
    ("d'ÁVILA", "D'Ávila"), ("SÃO JOÃO DEL-REI", "São João Del-Rei"), ("3M a1B", "3m A1b"), ("a_b", "A_B"),
    ("PUC-MG", "Puc-Mg"), ("  x  y ", "  X  Y "), ("", ""), (None, None),
])
def test_title_case(spark, raw, titled):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(title_case("v")).first()[0] == titled
    # Title casing is idempotent and ignores the case of its input.
    if raw:
        again = spark.createDataFrame([(titled,), (raw.lower(),), (raw.upper(),)], "v string")
        assert {r[0] for r in again.select(title_case("v")).collect()} == {titled}


@pytest.mark.parametrize("raw,slug", [
    ("Bolsas de Cotas Concedidas", "bolsas-de-cotas-concedidas"), ("Relatório 2024.csv", "relat-rio-2024-csv"),
    ("a__b--c", "a__b-c"), ("***", "recurso"), ("  Tab\tName  ", "tab-name"), ("", "recurso"),
])
def test_slugify(spark, raw, slug):
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(slugify("v")).first()[0]
    assert got == slug
    assert spark.createDataFrame([(got,)], "v string").select(slugify("v")).first()[0] == got


def test_fold_name_variants_agree(spark):
    # Made-up spellings of one name for the test.
    names = ["José  da Silva", " JOSÉ DA SILVA", "jose da silva", "Jose\tda Silva "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r[0] for r in df.select(fold_name("n")).collect()} == {"jose da silva"}
    blanks = spark.createDataFrame([(" ",), ("",), (None,)], "n string")
    assert {r[0] for r in blanks.select(fold_name("n")).collect()} == {None}


def test_bronze_load_nulls_only_exact_tokens(spark):
    row = ("1", "null", "", " ", "0", "NULL", "x", "null ", "2024-01-01")
    got = models.load_bronze(spark.createDataFrame([row], TEXT_SCHEMA)).first()
    assert tuple(got) == ("1", None, None, " ", "0", "NULL", "x", "null ", "2024-01-01")


def test_holder_ties_under_collation_are_broken_by_code_point(spark):
    # Spellings that differ only in case: under the collation lower case sorts first.
    rows = [("1", "2023", None, None, None, "7", n, None, None) for n in ["Ana", "ana", "ANA"]]
    got = models.dim_holders(models.silver_awards(spark.createDataFrame(rows, TEXT_SCHEMA))).first()
    assert got.bolsista == "ana"
