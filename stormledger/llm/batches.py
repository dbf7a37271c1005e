"""Utilities for processing Arrow text batches within Spark tasks in size-bounded slices."""

from array import array
from collections.abc import Callable
from itertools import pairwise
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20
# Token IDs are stored as binary values: one little-endian unsigned 32-bit integer per ID.
ID_TYPE = "<u4"
ID_BYTES = 4

_REMEMBERED_BYTES = 8 * 2**20


def get_text_batch_config(spark: SparkSession) -> dict[str, str | int]:
    """Return the Arrow batch size config, using ``SLICE_BYTES`` unless the session overrides it.

    By default, a batch holds up to 10,000 rows or 64 MB. Each task keeps several copies of it
    off-heap and in its Python worker, where Spark can neither track nor spill them.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    return {key: spark.conf.get(key, None) or SLICE_BYTES}


def map_texts(
    text: Column | str,
    start: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply a scalar Arrow UDF to a text column, treating nulls as empty strings.

    ``start`` is called once per task and returns the transform function. The transform receives
    about ``SLICE_BYTES`` of complete texts per call, so its memory usage does not depend on the
    session's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = start()
        for batch in batches:
            texts = batch.fill_null("")
            for row_slice in slices(pc.binary_length(texts).to_numpy()):
                yield transform(texts[row_slice])
        release_freed_memory()

    return F.arrow_udf(process_batches, result_type)(text)


def release_freed_memory() -> None:
    """Release unused allocator memory to the operating system.

    Python workers are reused across tasks. The Arrow and system allocators both retain freed
    memory, so a worker would otherwise hold the sum of their peak allocations.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Split rows into contiguous slices of about ``SLICE_BYTES``, given their sizes in bytes."""
    _, starts = np.unique(
        lengths_to_offsets(row_sizes)[:-1] // SLICE_BYTES, return_index=True
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(row_sizes)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and offsets for a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        kind
    )


class WordBatch(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``vocabulary`` and ``offsets`` delimit texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], offsets
    )


class WordEncoder:
    """Encode texts as token IDs, calling the slow tokenizer only for uncached words.

    ``may_cut[a, b]`` is true if splitting between bytes ``a`` and ``b`` leaves the tokens
    unchanged. The word cache has a fixed byte limit and is stored in Arrow arrays, because Python
    objects would use several times as much memory.
    """

    def __init__(self, encode_word: Callable[[str], list[int]], may_cut: np.ndarray):
        self._encode_word = encode_word
        self._may_cut = may_cut.ravel()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, before: list[int], after: list[int]) -> pa.Array:
        """Encode each text as binary token IDs, with prefix ``before`` and suffix ``after``."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = from_byte_buffer(data, boundaries, pa.binary()).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        encoded = from_byte_buffer(
            ids, id_offsets[np.searchsorted(boundaries, text_offsets)], pa.binary()
        )
        prefix, suffix = (
            np.array(affix_ids, ID_TYPE).tobytes() for affix_ids in (before, after)
        )
        return pc.binary_join_element_wise(prefix, encoded, suffix, b"")

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        """Return the token IDs for each unique word, tokenizing any cache misses."""
        # Build the hash table from the input words rather than from the entire cache.
        matches = pc.index_in(self._words, value_set=unique_words)
        indices = np.full(len(unique_words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = unique_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))

        decoded_words = cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False)
        encoded = (
            array("I", self._encode_word(word)).tobytes() for word in decoded_words
        )
        ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.large_binary())])
        if self._words.nbytes + cache_misses.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        else:
            hit_mask = matches.is_valid()
            self._words, self._ids = self._words.filter(hit_mask), self._ids.filter(
                hit_mask
            )
        return ids.take(indices)
