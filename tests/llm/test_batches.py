"""Tests that the word encoder's cache is bounded and does not affect results. Data is synthetic."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from stormledger.llm import batches
from stormledger.llm.batches import WordEncoder


def make_whitespace_encoder(encode_word) -> WordEncoder:
    boundary_mask = np.zeros((256, 256), bool)
    boundary_mask[:, ord(" ")] = True
    return WordEncoder(encode_word, boundary_mask)


def test_memory_usage_is_bounded_for_large_vocabulary():
    encoder = make_whitespace_encoder(lambda word: [int(word)])
    encoder.encode(pa.array([" 0"]), [], [])
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for start in range(0, 450_000, 50_000):
            numbers = range(start, start + 50_000)
            (ids,) = encoder.encode(
                pa.array(["".join(f" {n}" for n in numbers)]), [], []
            )
            assert ids.as_py() == np.array(numbers, "<u4").tobytes()
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - baseline_arrow_bytes < 12 * 2**20


def test_cache_retains_frequent_words_and_evicts_others(monkeypatch):
    monkeypatch.setattr(batches, "_REMEMBERED_BYTES", 300)
    call_counts = Counter()

    def encode_code_points(word: str) -> list[int]:
        call_counts[word] += 1
        return list(map(ord, word))

    encoder = make_whitespace_encoder(encode_code_points)
    for number in [*range(40), 0]:
        texts = [f" the é{number} the", "", " " + "x" * 10 * number]
        encoded = encoder.encode(pa.array(texts), [], [])
        assert [ids.decode("utf-32-le") for ids in encoded.to_pylist()] == texts
    assert (call_counts[" the"], call_counts[" é0"]) == (1, 2)


def test_empty_texts_encode_to_prefix_and_suffix_only():
    encoded = make_whitespace_encoder(lambda word: [7]).encode(
        pa.array(["", ""]), [1], [2]
    )
    assert encoded.to_pylist() == [np.array([1, 2], "<u4").tobytes()] * 2
