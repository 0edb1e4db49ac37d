"""Amounts per person against a plain version, on register entries made up for this test and on whole tables."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from estrela import jobs
from estrela.plans import matching


def folded(name):
    text = unicodedata.normalize("NFD", " ".join((name or "").split()))
    return "".join(c for c in text if not unicodedata.combining(c)).lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def plain(awards, registrations):
    """{person: (name, award ids, rows, amount)} of (award id, holder, amount) rows."""
    on_award, spelled = defaultdict(lambda: defaultdict(set)), defaultdict(Counter)
    for award_id, number, name in registrations:
        name, person = folded(name), re.sub("[^0-9]", "", number or "").lstrip("0")
        if award_id is not None and name and person:
            on_award[award_id][name].add(person)
            spelled[person][name] += 1
    ids, rows, amounts = defaultdict(set), Counter(), Counter()
    for award_id, holder, amount in awards:
        name, near = folded(holder), defaultdict(set)
        for other, persons in on_award.get(award_id, {}).items() if name else ():
            if 2 * (d := edits(name, other)) <= max(len(name), len(other)):
                near[d] |= persons
        nearest = near[min(near)] if near else set()
        person = next(iter(nearest)) if len(nearest) == 1 else None
        rows[person] += 1
        amounts[person] += amount or 0
        ids[person] |= {award_id} - {None}
    name_of = {p: min(c, key=lambda n: (-c[n], n)) for p, c in spelled.items()}
    return {p: (name_of.get(p), len(ids[p]), rows[p], pytest.approx(amounts[p])) for p in rows}


def result(df):
    return {r.person: (r.name, r.award_ids, r["rows"], r.total_amount) for r in df.collect()}


REGISTER = [("A", "001-2", "Ana Lima"), ("A", "12", "ana  lima"), ("A", "12", "A. Lima"), ("A", "7", "Ana Lina"), ("B", "12", "Ana Lima"),
            ("B", "9", "Ana Lima"), ("C", "8", "João Sá"), ("C", "", "Eva"), (None, "5", "Eva"), ("C", "x", None)]
AWARDS = [("A", "ANA LIMA", 10.0), ("A", "ana limaa", 5.0), ("A", "ana lixa", 1.0), ("A", "zzz", 2.0), ("B", "ana lima", 3.0),
          ("C", "joao sa", None), ("C", "joao", 4.0), ("C", "eva", 6.0), ("D", "ana lima", 7.0), (None, "ana lima", 8.0), ("A", None, 9.0),
          ("A", " ", 9.0)]


@pytest.mark.parametrize("block_names", [1, 1000])
def test_made_up_register(spark, block_names):
    silver = spark.createDataFrame(AWARDS, "id_bolsa string, bolsista string, valortotalprevisto double")
    register = spark.createDataFrame(REGISTER, "idbolsa string, cadastro string, bolsista string")
    got = result(matching.amount_by_person(silver, register, block_names))
    assert got == plain(AWARDS, REGISTER)
    assert got["12"] == ("ana lima", 1, 2, 15.0) and got["8"][2] == 2
    assert matching.amount_by_person(silver.limit(0), register.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    awards = jobs._silver(spark, tables).select("id_bolsa", "bolsista", "valortotalprevisto").collect()
    register = spark.read.parquet(f"{tables}/holder_registrations.parquet").select("idbolsa", "cadastro", "bolsista").collect()
    assert result(jobs.amount_by_person(spark, tables)) == plain(awards, register)
