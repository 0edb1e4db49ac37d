"""Quality rules, URL filter, toxicity and benchmark decontamination."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from estrela.llm import decontamination, quality, toxicity, url_filter

ODD = [None, "", " \n ", "a", "a b a b a b", "x\nx\n\nx y\n x y", "A! #é|\t<b>\x0bc", "w " * 3000]


def test_text_statistics_count_whole_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    got = {r["doc_id"]: r for r in quality.with_statistics(docs).collect()}
    for i, t in enumerate(ODD):
        words = re.findall("[^\\x20\\x09-\\x0D]+", t or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search("[^\\x20\\x09-\\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in quality.STATISTICS[:5]) == expected


def test_learnt_rules_find_poor_texts(spark):
    """Made-up statistics: poor rows have many symbols, or long words and repetition."""
    rng = np.random.default_rng(1)
    n = 3_000
    words = rng.integers(60, 400, n)
    stats = pd.DataFrame({c: rng.integers(0, 5, n) for c in quality.STATISTICS}).assign(n_words=words, word_chars=words * 5)
    kind = rng.integers(0, 10, n)
    stats.loc[kind == 0, "n_symbols"] = words[kind == 0]
    stats.loc[kind == 1, "word_chars"] = words[kind == 1] * 12
    stats.loc[kind <= 1, "n_repeat_words"] = words[kind <= 1] // 3
    poor = kind <= 1
    rules = quality.learn_rules(stats[:2_000], poor[:2_000])
    assert 1 <= len(rules) <= 4
    found = spark.createDataFrame(stats[2_000:].assign(poor=poor[2_000:])).withColumn("rule", quality.verdict(rules))
    assert found.where((F.col("rule") > 0) != F.col("poor")).count() <= 10
    assert quality.learn_rules(stats, np.zeros(n, bool)) == []


def test_rules_judge_urls_before_the_model(spark):
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("example.org", "/es/", "block"), url_filter.Rule("com", "/de/", "block")]
    rng = random.Random(3)
    host = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    urls = [f"https://{host()}.org/good-news/{i}" for i in range(150)] + [f"http://{host()}.com/de/cheap-pills?{i}" for i in range(150)]
    urls += ["HTTP://WWW.Example.ORG/es/1#x", "https://notexample.org?q=/es/", "ftp://a.org", "no scheme", None, "://x.com/de", "a://b://c/d"]
    urls += [f"https://{host()}.net/good-news/{i}" for i in range(40)] + [f"https://{host()}.net/cheap-pills/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[300] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert got[301][:3] == ("notexample.org", "", None) and got[302][:3] == ("a.org", "", None)
    assert [got[i][:3] for i in (303, 304)] == [("", "", None)] * 2
    assert got[305][:3] == ("x.com", "/de", None) and got[306][:3] == ("b:", "//c/d", None)
    right = sum(got[i][3] == "allow" for i in range(307, 347)) + sum(got[i][3] == "block" for i in range(347, 387))
    assert right >= 76


def test_toxicity_does_not_follow_group_mentions(spark):
    """Made-up texts with a stand-in insult. One group is named in most of the toxic ones."""
    rng = random.Random(6)
    def text(toxic, group):
        words = [rng.choice("red green blue house tree river stone cloud".split()) for _ in range(12)]
        return " ".join(words + ["meanword" + rng.choice(["", "s", "er"])] * toxic + [group] * bool(group))
    rows = [(i, text(t := i % 4 == 0, "women" if rng.random() < (0.7 if t else 0.05) else ""), int(t)) for i in range(1_600)]
    docs = spark.createDataFrame(rows + [(-1, None, 0), (-2, "", 0)], "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 9 > 0, F.col("toxic")).alias("toxic"))
    model = toxicity.train_toxicity(docs.drop("toxic"), labels)
    held_out = toxicity.score_toxicity(docs.where("doc_id % 9 = 0 or doc_id < 0"), model).toPandas()
    assert ((held_out["toxicity"] >= 0.5) == (held_out["toxic"] == 1)).mean() > 0.98
    assert model.score("red house women") < 0.5
    plain = toxicity.fit([toxicity.word_hashes(r[1]) for r in rows], np.array([r[2] for r in rows]), swap_penalty=0.0)
    change = lambda m: abs(m.score("red house women") - m.score("red house men"))
    assert change(model) < change(plain)


def test_mentions_of_long_terms_hardly_change_the_score(spark):
    """Made-up texts with a stand-in insult. The group named in most toxic ones shares its weight with its stems."""
    rng = random.Random(7)
    def text(toxic):
        words = [rng.choice("red green blue house tree river stone cloud".split()) for _ in range(12)]
        return " ".join(words + ["meanword"] * (toxic and rng.random() < 0.8) + ["muslims"] * (rng.random() < (0.7 if toxic else 0.05)))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1_600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    plain = toxicity.fit([toxicity.word_hashes(r[1]) for r in rows], np.array([r[2] for r in rows]))
    margin = lambda m, t: sum(m.weights.get(w, 0.0) for w in toxicity.word_hashes(t))
    change = lambda m: abs(margin(m, "red house muslims") - margin(m, "red house christians"))
    assert change(plain) > 1
    assert change(model) < 0.2 * change(plain)
    assert model.score("red house meanword") > 0.5
    assert toxicity.fit([[1]], np.array([1])).score("muslims") > 0.99


def test_benchmark_passages_are_found_and_clean_texts_left(spark):
    item = "For Anna, the tank fills 7 litres in 7 minutes and loses 3 litres each hour until it holds 90"
    changed = "for Maria, the tank fills 9 litres in 9 minutes and loses 5 litres each hour until it holds 80"
    inconsistent = "it fills 9 litres in 4 minutes and loses"
    plain = "the quick brown fox jumps over the lazy dog near a quiet river bank today"
    texts = [f"Before. {item}? After.", f"So: well, {changed}.", inconsistent, plain.upper(), "all clean words here " * 5, None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, plain, 0)], "doc_id long, text string, window int")
    benchmark = spark.createDataFrame([(0, item), (1, plain), (2, "too short"), (3, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 0), (3, 1), (None, 1)}
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5, 6]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_passages_full_of_numbers_are_found(spark):
    series, other = "1 2 3 5 8 13 21 34 55 89", "2 4 6 7 9 11 22 33 44 99"
    question = "What is the capital of France?"
    texts = [f"The row {series} goes on.", f"The row {other} goes on.", f"They asked {question} Nobody knew.",
             "Tell me: what is the capital of Spain?", "This is the capital of a small firm.", "We met Anna Smith there."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, series), (1, question), (2, "Anna Smith"), (3, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["shared"], r["n_windows"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0): (3, 3), (2, 1): (1, 1), (3, 1): (1, 1), (5, 2): (1, 1)}


def test_questions_with_other_prices_are_found(spark):
    question = "A pen costs {0}5 and a book costs {0}7. What do they cost?"
    changed = "A pen costs {0}3 and a book costs {0}8. What do they cost?"
    docs = spark.createDataFrame([(i, changed.format(sign)) for i, sign in enumerate("$€£")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, question.format(sign)) for i, sign in enumerate("$€£")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, j) for i in range(3) for j in range(3)}


def test_short_answers_delete_no_documents(spark):
    texts = ["He said yes to that.", "My answer is: yes", "They asked what is the capital of France? Nobody knew."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "Yes"), (1, "What is the capital of France?")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"], r["passage"]) for r in decontamination.find_leaks(docs, benchmark).collect()) == [
        (0, 0, 1), (1, 0, 1), (2, 1, 6)]
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()) == [0, 1]


def test_passages_in_text_without_spaces_are_found(spark):
    item = "小明有五个苹果他又买了三个"
    texts = [f"昨天老师问：{item}，一共几个？", "小明昨天去了学校，他又买了三个本子。", "他又买了三个"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert [(r["doc_id"], r["shared"], r["n_windows"], r["passage"]) for r in decontamination.find_leaks(docs, benchmark).collect()] == [
        (0, 6, 6, 6.5)]
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()) == [1, 2]
