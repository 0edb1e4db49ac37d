"""Near-duplicate groups against all pairs compared in full."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from estrela.llm import near_duplicates


def shingles(text):
    words = (text or "").split()
    return Counter(zip(*[words[k:] for k in range(5)]) if len(words) >= 5 else [tuple(words)] if words else [])


def alike(a, b):
    return sum((a & b).values()) >= 0.8 * sum((a | b).values()) > 0


def near_copies():
    """Made-up texts: a large group of near copies, small groups, exact copies, unrelated and odd ones."""
    rng = random.Random(2)
    text = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    def edited(words, changes):
        words = list(words)
        for _ in range(changes):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        return " ".join(words)
    big, small = text(300), [text(200) for _ in range(4)]
    texts = [edited(big, rng.randint(0, 4)) for _ in range(60)] + [edited(s, k) for s in small for k in (0, 1, 2, 9)]
    return texts + [" ".join(text(100)) for _ in range(20)] + [None, "", "  ", "one", "one", "one two three", "x " * 400, "x " * 390]


def test_groups_hold_every_link(spark):
    texts = near_copies()
    bags = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if alike(bags[i], bags[j]) or (texts[i] or "") == (texts[j] or ""):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r["doc_id"]: r for r in near_duplicates.label_groups(docs).collect()}
    assert [got[i]["group_id"] for i in range(len(texts))] == group
    assert [got[i]["group_size"] for i in range(len(texts))] == [group.count(g) for g in group]
    for order in (docs, docs.orderBy(F.desc("doc_id")), docs.unionByName(docs).repartition(7)):
        kept = near_duplicates.keep_one_each(order)
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert kept.columns == docs.columns
    assert sorted(group[r["doc_id"]] for r in kept.collect()) == sorted(set(group))


def test_copies_that_are_only_like_their_original_are_grouped(spark):
    """Made-up texts: 1,000 copies, each about 0.85 like the original and about 0.73 like each other."""
    rng = random.Random(4)
    original = [f"w{k}" for k in range(300)]
    texts = [" ".join(original)]
    for i in range(1_000):
        words = list(original)
        for k in range(5):
            words[60 * k + rng.randrange(5, 50)] = f"new{i}-{k}"
        texts.append(" ".join(words))
    bags = [shingles(t) for t in texts]
    assert all(alike(bags[0], b) for b in bags)
    assert sum(alike(bags[i], bags[i + 1]) for i in range(1, 1_000)) < 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["group_id"], r["group_size"]) for r in near_duplicates.label_groups(docs).collect()} == {(0, 1_001)}


def test_signatures_estimate_weighted_similarity():
    errors = []
    for k in range(60):
        # Few distinct shingles that stand often: the weights matter.
        texts = [f"a{k} b " * 10 + "c d e f g", f"a{k} b " * 6 + "c d e h"]
        row, shingle, count = near_duplicates.shingle_bags(texts)
        signature = near_duplicates.signatures(row, shingle, count, 2, 150)
        items = np.repeat(shingle, count), np.repeat(row, count)
        exact = near_duplicates.similarity(items[0][items[1] == 0], items[0][items[1] == 1])
        errors.append((signature[0] == signature[1]).mean() - exact)
    assert abs(np.mean(errors)) < 0.02


def test_an_empty_table_has_no_groups(spark):
    assert near_duplicates.label_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_just_above_the_threshold_are_found_and_those_below_left(spark):
    """Made-up texts of random words and a copy of each, with words changed until it is about 0.8 like its original."""
    rng = random.Random(5)
    rows, expected = [], {}
    for i in range(600):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 400))]
        copy = list(words)
        for at in rng.sample(range(len(words)), max(1, round(len(words) * rng.uniform(0.005, 0.04)))):
            copy[at] = f"new{rng.randrange(5000)}"
        bags = [shingles(" ".join(w)) for w in (words, copy)]
        expected[2 * i] = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(copy))]
    got = {r.doc_id: r.group_id for r in near_duplicates.label_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    linked = {i for i in expected if got[i] == got[i + 1]}
    close = {i for i, s in expected.items() if s >= 0.8}
    assert sum(0.8 <= expected[i] < 0.85 for i in close) > 50 and len(close) < 550
    assert linked == close
