"""Alignment of two tokenizers against comparing all their tokens' byte ranges."""

import os
import re
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from estrela.llm import alignment, jobs

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
NEW = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def ranges(parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends], ends))


def by_hand(texts):
    """The columns ``NEW`` for each text, from the byte range of every token."""
    byte_bpe = Tokenizer.from_file(BYTE_BPE)
    byte_bpe.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=PIECES)
    letter = {}
    for b in range(256):  # a byte without a letter of its own takes the next one from U+0100 on
        own = 33 <= b <= 126 or 161 <= b <= 172 or b >= 174
        letter[chr(b) if own else chr(256 + sum(v not in range(33, 127) and not 161 <= v <= 172 and v < 174 for v in range(b)))] = b
    rows = []
    for text in texts:
        a = byte_bpe.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        bytes_a = [bytes(letter[c] for c in byte_bpe.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(model.id_to_piece, b)]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        at_a, at_b = ranges(bytes_a), ranges(bytes_b)
        holder = [j for j, (s, e) in enumerate(at_b) for _ in range(s, e)]  # the second tokenizer's token at each byte
        links = [(i, b[j]) for i, (s, e) in zip(a, at_a) for j in sorted(set(holder[s:e]))]
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        group = {end: ([], []) for end in ends}
        for side, ids, at in ((0, a, at_a), (1, b, at_b)):
            for i, (_, e) in zip(ids, at):
                group[ends[bisect_left(ends, e)]][side].append(str(i))
        groups = [(",".join(x), ",".join(y)) for x, y in group.values()]
        rows.append((len(a), len(b), groups, links))
    count = Counter(pair for *_, links in rows for pair in set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(n_a, n_b, len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
             sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in rows]


# Made-up texts with blanks at every place, bytes outside both vocabularies and marks of the models' own.
TEXTS = [None, "", " ", "  ", "a", " a  b ", "the cat sat on the mat", "the cat, the\n dog\t.", "ﬁ ① x漢字かな 漢字", "a▁b the cat", "▁",
         "<s> </s> <0x41> <|endoftext|> x<|endoftext|>y", "12345 3.14 R$ 1.234,56", "Instituição científica d'água", "👩‍👩‍👧 é é", "x" * 700, "ab" * 301,
         "the cat sat on the mat", "a\x00b\x1c c\x85 d"]


# Without room for common links, all take the way of the rare ones.
@pytest.mark.parametrize("shared_bytes", [0, 32 * 40, 1 << 20])
def test_alignment_equals_comparing_ranges(spark, shared_bytes):
    docs = spark.createDataFrame([(None if i % 4 == 0 else 7, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, place long").repartition(3)
    got = alignment.align_tokenizers(docs.withColumn("n_a", docs.place), BYTE_BPE, PIECES, shared_bytes=shared_bytes)
    assert [tuple(r[c] for c in NEW) for r in sorted(got.collect(), key=lambda r: r.place)] == by_hand(TEXTS)


def test_products_equal_dense_ones():
    rng = np.random.default_rng(3)

    def sparse(dense):
        row, column = np.nonzero(dense)
        return alignment.Csr(np.concatenate([[0], np.cumsum((dense > 0).sum(1))]), column, dense[row, column], dense.shape[1])

    def dense(m):
        out = np.zeros((len(m.starts) - 1, m.width), int)
        out[m.rows(), m.columns] = m.values
        return out

    a, b = rng.integers(0, 3, (7, 9)) * rng.integers(0, 2, (7, 9)), rng.integers(0, 3, (9, 5))
    assert (dense(alignment.product(sparse(a), sparse(b))) == a @ b).all()
    assert (dense(sparse(a).transpose()) == a.T).all()
    assert (alignment.product_sizes(sparse(a), sparse(b)) == (a > 0) @ (b > 0).astype(int).sum(1)).all()


def test_group_links_join_all_tokens_of_a_group():
    found = alignment.align(np.array([2, 2, 1]), np.array([1, 3, 1]))
    links = alignment.product(*found.shared_groups())
    assert list(zip(links.rows(), links.columns)) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]


def test_no_documents(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), BYTE_BPE, PIECES).collect() == []


def test_documents_are_aligned(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    got = {r.doc_id: tuple(r[c] for c in NEW) for r in jobs.align_document_tokens(spark, sf001).collect()}
    assert got == {r.doc_id: e for r, e in zip(docs, by_hand([r.text for r in docs]), strict=True)}
