"""Tests that the encoder and decoder match the sentencepiece reference implementation."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm.pieces import decode_ids, encode_texts
from ledgermill.llm.queries import PIECE_MODEL_FILE, load_piece_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@settings(max_examples=500)
@given(st.text())
def test_matches_sentencepiece_on_arbitrary_text(model, library, text):
    ids = library.encode(text)
    assert model.encode(text).tolist() == ids
    assert model.decode(ids) == library.decode(ids)


def test_encodes_concatenated_pieces_and_repeated_spaces(model, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(token_id) for token_id in range(library.get_piece_size())
    ]
    for _ in range(3000):
        sampled = rng.sample(pieces, 6)
        parts = [
            rng.choice([piece, piece.strip("▁"), " " * rng.randrange(40)])
            for piece in sampled
        ]
        assert model.encode("".join(parts)).tolist() == library.encode("".join(parts))


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(2)
    for _ in range(5000):
        ids = [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(6)]
        assert model.decode(ids) == library.decode(ids)


def test_handles_edge_case_rows(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<s></s><unk><0x41>▁x",
        "ab" * 100_000,
        " " * 1000,
        "a few words, " * 50_000,
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", [(None, t) for t in texts]), "ids"
    )
    rows = decode_ids(encode_texts(docs_df, model, add_begin=True), model).collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert row.decoded == library.decode(row.ids)


def test_handles_empty_table_and_null_ids(spark, model):
    assert encode_texts(documents(spark, []), model).collect() == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert decode_ids(null_ids_df, model).first().decoded == ""
