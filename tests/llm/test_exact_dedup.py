"""Exact deduplication against brute force over every window."""

import random
import re

import numpy as np
import pytest

from estrela.llm import passages, substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, spans string"


def texts_with_copies():
    """Made-up texts that share passages, with repeated, periodic, empty, null and non-ASCII ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5)))
    common = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "é" * 150, "ab " * 120, "ab " * 120]
    for _ in range(40):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(3)]
        texts.append(rng.choice([" ", "\n"]).join([parts[0], common[rng.randint(0, 50):], parts[1], parts[2]]))
    return [*texts, texts[7], texts[8], texts[8][:200]]


def bytes_left(texts, length, keep_first):
    seen = {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        for p in range(len(data) - length + 1):
            seen.setdefault(data[p:p + length], []).append(i)
    for i, t in enumerate(texts):
        data, gone = (t or "").encode(), set()
        for p in range(len(data) - length + 1):
            places = seen[data[p:p + length]]
            if min(places) < i if keep_first else len(places) > 1:
                gone |= set(range(p, p + length))
        yield i, len(data), len(gone), sum(g - 1 not in gone for g in gone), bytes(b for j, b in enumerate(data) if j not in gone)


def words_left(texts, window):
    first = {}
    for i, t in enumerate(texts):
        words, gone = re.findall("[^\\x20\\x09-\\x0D]+", t or ""), set()
        for p in range(len(words) - window + 1):
            if first.setdefault(tuple(words[p:p + window]), i) < i:
                gone |= set(range(p, p + window))
        yield i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)


# With 2 kinds per task, nearly every shared passage takes the way for very common ones.
@pytest.mark.parametrize("kinds", [2, 20_000])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_bytes_go(spark, monkeypatch, kinds, keep_first):
    monkeypatch.setattr(suffix_dedup, "KINDS_PER_TASK", kinds)
    texts = texts_with_copies()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = suffix_dedup.remove_repeats(docs, 50, keep_first).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == list(bytes_left(texts, 50, keep_first))


@pytest.mark.parametrize("kinds", [2, 3_000])
def test_passages_of_earlier_documents_go(spark, monkeypatch, kinds):
    monkeypatch.setattr(substring_dedup, "KINDS_PER_TASK", kinds)
    texts = texts_with_copies()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = substring_dedup.remove_known_passages(docs, 12).collect()
    assert sorted(tuple(r) for r in got) == list(words_left(texts, 12))


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeats(docs).count() == 0
    assert substring_dedup.remove_known_passages(docs).count() == 0


def test_previous_factors_name_the_first_copy():
    rng = np.random.default_rng(3)
    for _ in range(60):
        text = rng.integers(97, 99, rng.integers(1, 90)).astype(np.uint8)
        length, data = int(rng.integers(1, 30)), text.tobytes()
        expected = [data.find(data[i:i + length]) for i in range(len(data) - length + 1)]
        assert suffix_dedup.previous_factors(text, length).tolist() == expected


def test_matching_statistics_give_the_longest_known_ending():
    rng = random.Random(4)
    for _ in range(60):
        known = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 25))) for _ in range(3)]
        text = "".join(rng.choice("abc") for _ in range(30))
        automaton = substring_dedup.SuffixAutomaton()
        for k in known:
            automaton.add(list(k))
        longest = lambda end: max(n for n in range(end + 1) if n == 0 or any(text[end - n:end] in k for k in known))
        assert automaton.matching_statistics(list(text)) == [longest(i + 1) for i in range(len(text))]


def test_long_texts_are_cut_into_blocks(monkeypatch):
    values = np.random.default_rng(1).integers(0, 1 << 60, 5_000).astype(np.uint64)
    whole = next(passages.pieces_of(values, np.array([0, 5_000]), 100))
    monkeypatch.setattr(passages, "BLOCK", 700)
    parts = list(passages.pieces_of(values, np.array([0, 5_000]), 100))
    assert len(parts) == 8 and sum(p["n"].sum() for p in parts) == whole["n"].sum() == 4_901
    assert set(whole["anchor"]) == {a for p in parts for a in p["anchor"]}
