"""Token counts against the tokenizer's own, text by text."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from estrela.llm import jobs
from estrela.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# Made-up texts: runs of blanks at every place, other white space, marks and characters of the model's own.
TEXTS = [None, "", " ", "   ", "a", "a ", " a", "a  b", "  a   b  ", "a\n b\tc \n", "ﬁ ①　x", "▁a ▁", "<s> </s> <0x41> <unk>",
         "a\x00b c", "漢字かな交じり文" * 50, "x" * 5000, "the cat " * 3000, "2024 12,5 R$ 3", "é é 👩‍👩‍👧", "the cat", "the cat"]


# With 64 bytes for common words, nearly every word takes the way of the rare ones.
@pytest.mark.parametrize("shared_bytes", [0, 64, 1 << 20])
def test_counts_are_the_tokenizers(spark, model, shared_bytes):
    rows = [(None if i % 5 == 0 else i // 2, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, uses long").repartition(3)
    counted = count_tokens(docs, model, shared_bytes=shared_bytes)
    assert counted.columns == ["doc_id", "uses", "n_tokens"]
    tokenizer = SentencePieceProcessor(model_file=model)
    expected = {i: (d, len(tokenizer.encode(t)) if t else 0) for d, t, i in rows}
    assert {r.uses: (r.doc_id, r.n_tokens) for r in counted.collect()} == expected


def test_no_documents(spark, model):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_documents_are_counted(spark, sf001, model):
    tokenizer = SentencePieceProcessor(model_file=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.count_document_tokens(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        text = r.text or ""
        n = len(tokenizer.encode(text))
        assert got.pop(r.doc_id) == (len(text.encode()), n, n > 4096)
    assert not got
