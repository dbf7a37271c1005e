"""Tests that compare ``PieceEncoder`` with the SentencePiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from stormledger.llm.inputs import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from stormledger.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from tests.llm.support import EDGE_CASE_DOCUMENTS, table, with_clashing_columns


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def test_encoder_matches_sentencepiece_on_random_pieces_and_ties(library):
    rng = random.Random(0)
    pieces = [
        piece.replace("▁", " ") for piece in library.id_to_piece(list(range(32_000)))
    ]
    edge_cases = [
        *" ▁\n\t\x00\ufffd😀𒀀ab.-=",
        "  ",
        " " * 17,
        "aa",
        "ab",
        "<s>",
        "<0x41>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16)))
        for fragments in (pieces, pieces[259:600], edge_cases)
        for _ in range(2500)
    ]
    actual = PieceEncoder(library).encode(pa.array(texts)).to_pylist()
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_check_raises_on_mismatch_with_sentencepiece(library):
    encoder = PieceEncoder(library)
    with pytest.raises(ValueError):
        encoder.check(pa.array(["one"]), encoder.encode(pa.array(["two"])))


def test_encodes_and_decodes_edge_case_documents(spark, library):
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    documents_df = with_clashing_columns(table(spark, EDGE_CASE_DOCUMENTS))
    encoded_df = encode_pieces(documents_df, path, with_decoded=True)
    result = encoded_df.withColumn("again", decode_pieces("ids", path)).collect()
    assert len(result) == len(EDGE_CASE_DOCUMENTS)
    for row in result:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (ids, len(ids))
        assert row.decoded == row.again == library.decode(ids)
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert (
        table(spark, [(None,)], "ids binary")
        .select(decode_pieces("ids", path))
        .first()[0]
        == ""
    )
    assert encode_pieces(table(spark, []), path).collect() == []
