"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Each word is split into characters. A priority queue holds every adjacent pair that forms a
vocabulary piece, ordered by score, and the best pair is merged until none remain. Each task does
this once per distinct word, which is several times faster than running the library on every text,
and spot-checks its output against the library in every batch.
"""

from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stormledger.llm.batches import ID_BYTES, ID_TYPE, WordEncoder, map_texts

_SPACE_MARK = "▁"


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    text: str = "text",
    with_decoded: bool = False,
    check_every: int = 32,
) -> DataFrame:
    """Add token ``ids`` (including BOS and EOS), ``n_tokens`` and optionally ``decoded``.

    ``ids`` is binary: one little-endian unsigned 32-bit integer per id. In each batch, the first
    and every ``check_every``-th text is also encoded by the library, and any mismatch fails the
    job. This check is also how non-BPE models are rejected.

    A null text is treated as empty and encodes to BOS and EOS only. Texts are never truncated.
    Pairs with equal scores merge left to right. Rows are processed independently, so duplicates are
    preserved and empty input returns no rows.
    """
    model = Path(model_path).read_bytes()
    fields = {"ids": "binary"} | ({"decoded": "string"} if with_decoded else {})

    def build_encoder():
        encoder = PieceEncoder(SentencePieceProcessor(model_proto=model))

        def encode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            encoder.check(texts[::check_every], ids[::check_every])
            decoded = [_decode(encoder.library, ids)] if with_decoded else []
            return pa.StructArray.from_arrays([ids, *decoded], list(fields))

        return encode

    result = map_texts(
        text,
        build_encoder,
        ", ".join(f"{name} {dtype}" for name, dtype in fields.items()),
    )
    encoded_df = documents.withColumns({name: result[name] for name in fields})
    return encoded_df.withColumn("n_tokens", F.expr(f"length(ids) DIV {ID_BYTES}"))


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode binary token ids to text, omitting BOS and EOS. Null decodes to an empty string."""
    model = Path(model_path).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode(processor, batch.fill_null(b"")) for batch in batches)

    return F.arrow_udf(decode, "string")(ids)


class PieceEncoder:
    """Per-task BPE encoder holding the model's vocabulary and a cache of encoded words."""

    def __init__(self, processor: SentencePieceProcessor):
        self.library = processor
        predicates = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = list(range(processor.get_piece_size()))
        is_special = np.any([predicate(piece_ids) for predicate in predicates], axis=0)
        regular_ids = np.flatnonzero(~is_special).tolist()
        pieces = [
            piece.replace(_SPACE_MARK, " ")
            for piece in processor.id_to_piece(regular_ids)
        ]
        self._ids = dict(zip(pieces, regular_ids))
        self._costs = {
            piece: -score
            for piece, score in zip(pieces, processor.get_score(regular_ids))
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if processor.unk_id() in self._byte_ids:
            raise ValueError("the model must fall back to bytes for unknown characters")
        self._words = WordEncoder(
            self._encode_word, _build_piece_boundary_table(pieces)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self.library.normalize(t).replace(_SPACE_MARK, " ")
            for t in texts.to_pylist()
        ]
        bos_eos_ids = [self.library.bos_id()], [self.library.eos_id()]
        return self._words.encode(pa.array(normalized, pa.string()), *bos_eos_ids)

    def check(self, texts: pa.Array, ids: pa.Array) -> None:
        for text, actual in zip(texts.to_pylist(), ids.to_pylist()):
            expected = self.library.encode(text, add_bos=True, add_eos=True)
            if np.frombuffer(actual, ID_TYPE).tolist() != expected:
                raise ValueError(
                    "the sentencepiece library gives other ids; is it a BPE model?"
                )

    def _encode_word(self, word: str) -> list[int]:
        get_cost, size = self._costs.get, len(word)
        # ``ends[i]`` is the end of the symbol starting at i, or 0 once merged into the previous one.
        ends = [*range(1, size + 1), 0]
        previous = list(range(-1, size))
        merge_heap = [
            (cost, i, i + 2)
            for i in range(size - 1)
            if (cost := get_cost(word[i : i + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (cost := get_cost(word[previous[start] : end])) is not None:
                heappush(merge_heap, (cost, previous[start], end))
            if end < size and (cost := get_cost(word[start : ends[end]])) is not None:
                heappush(merge_heap, (cost, start, ends[end]))

        ids, start = [], 0
        while start < size:
            symbol, start = word[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids


def _build_piece_boundary_table(pieces: list[str]) -> np.ndarray:
    """Build a mask of the byte pairs that span a character boundary and occur in no piece."""
    # 0xFF is a safe separator because it never occurs in UTF-8.
    piece_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in pieces), np.uint8
    )
    is_boundary = np.ones((256, 256), bool)
    is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
    is_boundary[:, 0x80:0xC0] = False
    return is_boundary


def _decode(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    texts = [
        processor.decode(np.frombuffer(row, np.int32)) if row else ""
        for row in ids.to_pylist()
    ]
    return pa.array(texts, pa.string())
