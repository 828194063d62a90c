"""Merges, ids and texts against the sentencepiece library; the texts are made up for the tests."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickguard.llm import piece_codec, token_counts
from clickguard.llm.piece_merges import vocabulary

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "a", "  two  spaces  ", "the " * 400, "a" * 2000, " " * 900 + "x", "naïve café", "日本語 テスト", "\x00\t\r\n", "𝔸 <s> </s> ▁x"]


def ids_of(text):
    vocab = vocabulary(MODEL)
    words = vocab.words(text)
    return vocab.encode_words(words)[0].tolist() if words else []


@pytest.mark.parametrize("text", ODD)
def test_ids_match_the_library(text):
    assert ids_of(text) == vocabulary(MODEL).model.encode(text)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abeht  ▁é日𝔸\n", max_size=60))
def test_any_text_matches_the_library(text):
    model = vocabulary(MODEL).model
    assert ids_of(text) == model.encode(text)
    assert vocabulary(MODEL).decode(model.encode(text)) == model.decode(model.encode(text))


def test_columns_over_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    model = vocabulary(MODEL).model
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs, MODEL, limit=100).collect()}
    digests = {r.doc_id: r for r in piece_codec.round_trip_digests(docs, MODEL).collect()}
    texts = {r.doc_id: r for r in piece_codec.decode_ids(piece_codec.encode_texts(docs, MODEL), MODEL).collect()}
    for i, text, _ in rows:
        ids = model.encode(text or "", add_eos=True)
        assert (counts[i].n_tokens, counts[i].n_bytes) == (len(ids) - 1, len((text or "").encode()))
        assert counts[i].over_limit == (len(ids) - 1 > 100)
        assert list(texts[i].ids) == ids and texts[i].decoded == model.decode(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0
