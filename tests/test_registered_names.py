"""Pairs of registered holder names against comparing all of them, and the matcher's quality on them."""

import itertools
import re
import unicodedata

import pytest

from estrela import jobs
from estrela.plans import matching

SCHEMA = "registration_id long, idbolsa string, cadastro string, bolsista string"


def folded(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", " ".join((name or "").split())) if not unicodedata.combining(c))
    return plain.lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def by_hand(rows):
    persons = {}
    for _, award, number, name in rows:
        person = re.sub("[^0-9]", "", number or "").lstrip("0")
        if award is not None and folded(name) and person:
            persons.setdefault(award, {}).setdefault(folded(name), set()).add(person)
    return sorted((award, a, b, bool(names[a] & names[b]), edits(a, b))
                  for award, names in persons.items() for a, b in itertools.combinations(sorted(names), 2))


# With 3 names in a block, an award's names meet in many tasks.
@pytest.mark.parametrize("block_names", [3, 1000])
def test_all_pairs_of_an_award_are_labelled(spark, block_names):
    """Made-up registrations."""
    numbers = ["001.234-5", " 12345", "777", None, "", "pendente", "42"]
    names = ["Ana  Lima", "ANA LIMÁ", "Ana L.", "Bia", " ", None, "João da Sílva", "joao silva", "Zoé"]
    rows = [(i, award, numbers[i % 7], names[(i // 2) % 9]) for i, award in enumerate(["A"] * 60 + ["B"] * 5 + [None] * 4 + ["C"])]
    pairs = matching.registered_pairs(spark.createDataFrame(rows, SCHEMA), block_names)
    assert sorted(tuple(r) for r in pairs.collect()) == by_hand(rows)


def test_whole_tables(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/holder_registrations.parquet").select("registration_id", "idbolsa", "cadastro", "bolsista").collect()]
    assert sorted(tuple(r) for r in jobs.holder_match_pairs(spark, sf01).collect()) == by_hand(rows)
    quality = jobs.holder_match_quality(spark, sf01).collect()
    pairs, same, hits, false_hits = (sum(r[c] for r in quality) for c in ("pairs", "same_pairs", "hits", "false_hits"))
    assert (pairs, same) == (len(by_hand(rows)), sum(r[3] for r in by_hand(rows)))
    assert hits / same - false_hits / (pairs - same) >= 0.3
