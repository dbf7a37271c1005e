"""Tests for sequence packing against reference token IDs and known cutting-stock optima."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stormledger.llm.byte_pairs import build_word_encoder
from stormledger.llm.cutting_stock import plan_runs, solve_patterns
from stormledger.llm.inputs import BPE_TOKENIZER_FILE, resolve_tokenizer_path
from stormledger.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000'.,!<|>_-7é²中😀\u0301Ж",
    *(
        "  ",
        "\n\n",
        " the",
        "word",
        "'s",
        "'ll",
        "It",
        "2024",
        "<|endoftext|>",
        "...",
        "e",
    ),
]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [BPE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    path = resolve_tokenizer_path(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)]
    texts += [
        f"a{chr(code_point)}b {chr(code_point)}1{chr(code_point)} !{chr(code_point)}"
        for code_point in range(0x600)
    ]
    actual = build_word_encoder(Path(path).read_text("utf-8")).encode(
        pa.array(texts), [], []
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert list(map(unpacked, actual.to_pylist())) == [
        encoding.ids for encoding in expected
    ]


def test_linear_program_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_patterns(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(452.25, rel=0.001)
    assert (
        pattern_counts @ patterns == pytest.approx(demand)
        and max(patterns @ sizes) <= 100
    )


@pytest.mark.parametrize(
    "histogram",
    [{}, {1: 5000}, {1100: 40}, {2048: 3, 1: 1}, dict.fromkeys(range(1, 2049, 23), 9)],
)
def test_runs_place_each_item_once_within_padding_limit(histogram):
    runs = plan_runs(histogram, 2048, max_padding=0.02)
    items = sorted(
        (r.position + n * r.stride, r.length) for r in runs for n in range(r.count)
    )
    assert Counter(length for _, length in items) == Counter(histogram)
    end = 0
    for position, length in items:
        assert position == end or (
            position % 2048 == 0 and 0 < position - end <= 0.02 * 2048
        )
        end = position + length


def test_packs_large_corpus_with_little_padding_and_few_splits():
    histogram = {
        n: int(1e9 * np.exp(-np.log(n / 600) ** 2) / n) + 1 for n in range(1, 2049)
    }
    runs = plan_runs(histogram, 2048, max_padding=0.02)
    total_capacity = max(run.position + run.count * run.stride for run in runs)
    assert (
        sum(length * count for length, count in histogram.items())
        >= 0.99 * total_capacity
    )
    assert sum(run.count for run in runs if run.stride < 2048) <= 0.05 * sum(
        histogram.values()
    )


def test_pieces_reconstruct_documents_and_fill_sequences_without_gaps(spark):
    rows = [
        (n, generate_text(n, 1 + n * n % 90)) for n in range(150)
    ] + EDGE_CASE_DOCUMENTS
    path = resolve_tokenizer_path(BPE_TOKENIZER_FILE)
    documents_df = with_clashing_columns(table(spark, rows))
    packed_df = pack_documents(
        documents_df, path, end_id=1, sequence_length=300, max_padding=0.02
    )
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(path)
    encoded = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected_docs = [
        (doc_id, [*encoding.ids, 1]) for (doc_id, _), encoding in zip(rows, encoded)
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpacked(piece.ids), piece.start)
    ) == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected_docs
        for token in enumerate(ids)
    )

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        assert 0 < piece.length == len(piece.ids) / 4
        sequences[piece.sequence_id] += unpacked(piece.ids)
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        294 <= len(sequences[sequence_id]) <= 300
        for sequence_id in range(len(sequences) - 1)
    )
    for row in assemble_sequences(packed_df, pad_id=7, sequence_length=300).collect():
        assert unpacked(row.ids) == sequences[row.sequence_id] + [7] * (
            300 - sum(row.lengths)
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            table(spark, []), resolve_tokenizer_path(BPE_TOKENIZER_FILE), 1
        ).collect()
        == []
    )
