import os

import pytest
from sentencepiece import SentencePieceProcessor

from stationpulse.llm import sentencepieces
from stationpulse.llm.sentencepieces import decode, encode

TEXTS = [None, "", " ", "   ", "a", " a", "a ", "a  b   c", "tab\tand\nline\r\n", "▁x ▁ y", "naïve café 東京 🚲", " no　break", "x" * 5000,
         "a" + " " * 3000 + "b", "the same words the same words", "<s> </s> <unk>", "nul\x00l", "word " * 20000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_are_those_of_the_library(spark, model_file, monkeypatch):
    monkeypatch.setattr(sentencepieces, "PART_BYTES", 10_000)
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(None, "no id", "x", 1), (3, "again", "x", 1), (3, "again", "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, chunk int").repartition(4)
    found = decode(encode(documents, model_file), model_file).collect()
    library = SentencePieceProcessor(model_file=model_file)
    expected = [(i, library.encode(text or "", add_eos=True)) for i, text, *_ in rows]
    by_id = lambda row: (row[0] is None, row)
    assert sorted([(r["doc_id"], r["ids"]) for r in found], key=by_id) == sorted(expected, key=by_id)
    assert all(r["text"] == library.decode(r["ids"]) for r in found)


def test_no_documents(spark, model_file):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(documents, model_file), model_file).collect() == []
