"""Candidate span generation and span-level feature extraction for a line of text.

An entity lies within one line, has at most ``MAX_TOKENS`` tokens, and either contains an anchor
(such as a digit or ``@``) or closely follows a cue word. Text with neither has no candidates.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stormledger.llm.pii_rules import extract_digits, is_card_number, is_octet

MAX_TOKENS = 16
FEATURE_BITS = 17

# Cue words that typically precede PII, by category.
CUES = {
    "title": ("mr", "mrs", "ms", "dr", "prof"),
    "credential": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
    ),
}
# Other words used as lexical features, by category.
LEXICON = {
    "at": ("at",),
    "dot": ("dot",),
    "domain": ("com", "org", "net", "edu", "gov", "io"),
    "dialling": ("phone", "tel", "call", "fax", "mobile"),
    "street": (
        "street",
        "avenue",
        "ave",
        "road",
        "rd",
        "lane",
        "drive",
        "boulevard",
        "blvd",
    ),
}
# Prefix of AWS access key IDs.
ACCESS_KEY_PREFIX = "AKIA"
# Prefilter that matches every text with a candidate. Must be valid in both Python and Arrow.
ANCHOR_PATTERN = (
    rf"[0-9@]|{ACCESS_KEY_PREFIX}|(?:^|[^A-Za-z])"
    rf"(?i:dot|{'|'.join(word for words in CUES.values() for word in words)})(?:[^A-Za-z]|$)"
)

_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_WORD_TO_CLASS = {
    word: name for name, words in (CUES | LEXICON).items() for word in words
}
_CUE_WINDOW = 4
_MARGIN = MAX_TOKENS + 2
_STARTS_PER_BLOCK = 2048
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


class Candidates(NamedTuple):
    """Candidate spans as start and exclusive end token indices, with their hashed features."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class TokenizedLine:
    """A line tokenized into alphanumeric runs and individual symbols."""

    def __init__(self, text: str):
        self._text = text
        spans = (match.span() for match in _TOKEN_PATTERN.finditer(text))
        self.firsts, self.lasts = np.fromiter(spans, np.dtype((np.int64, 2))).T
        self.size = len(self.firsts)

        # Pad the end with blank tokens. Negative indices wrap around, so this also pads the start.
        feature_table = np.zeros((self.size + _MARGIN, 7), np.int64)
        token_features = (
            _extract_token_features(match[0]) for match in _TOKEN_PATTERN.finditer(text)
        )
        feature_table[: self.size] = np.fromiter(
            token_features, np.dtype((np.int64, 7))
        )
        (
            self._shape,
            self._rough,
            self._digits,
            self._words,
            self._large,
            cue,
            anchor,
        ) = feature_table.T
        self._glued = np.zeros(len(feature_table), np.int64)
        self._glued[1 : self.size] = self.firsts[1:] == self.lasts[:-1]

        self._cue = np.zeros(len(feature_table), np.int64)
        for distance in range(_CUE_WINDOW, 0, -1):
            preceding_cue = np.roll(cue * self._shape, distance)
            self._cue = np.where(
                preceding_cue != 0, preceding_cue + distance, self._cue
            )
        self._is_anchor = anchor > 0

    def candidates(self) -> Iterator[Candidates]:
        """Yield all candidate spans in bounded batches, ordered by start token."""
        for block_start in range(0, self.size, _STARTS_PER_BLOCK):
            yield self._candidates(
                np.arange(block_start, min(block_start + _STARTS_PER_BLOCK, self.size))
            )

    def _candidates(self, start_indices: np.ndarray) -> Candidates:
        windows = start_indices[:, None] + np.arange(MAX_TOKENS)
        is_anchored = np.logical_or.accumulate(self._is_anchor[windows], axis=1)
        is_candidate = (is_anchored | (self._cue[start_indices, None] != 0)) & (
            windows < self.size
        )
        has_candidate = is_candidate.any(axis=1)
        windows, is_candidate = windows[has_candidate], is_candidate[has_candidate]
        start = windows[np.nonzero(is_candidate)[0], 0]
        last = windows[is_candidate]

        def aggregate_spans(values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
            return ufunc.accumulate(values, axis=1)[is_candidate]

        shape = self._shape
        coarse_shape = self._rough
        is_adjacent = self._glued
        is_gap = (1 - is_adjacent[windows]) * (np.arange(MAX_TOKENS) > 0)
        hash_powers = np.cumprod(np.full(MAX_TOKENS, _HASH_MULTIPLIER))
        shape_hash = aggregate_spans((shape[windows] + is_gap) * hash_powers)
        coarse_shape_hash = aggregate_spans(
            (coarse_shape[windows] + is_gap) * hash_powers
        )
        shape_bitmask = aggregate_spans(1 << coarse_shape[windows] % 63, np.bitwise_or)
        digit_count = np.minimum(aggregate_spans(self._digits[windows]), 20)
        word_count = aggregate_spans(self._words[windows])
        gap_count = aggregate_spans(is_gap)
        has_large_number = aggregate_spans(self._large[windows]) > 0
        log_length = np.log2(self.lasts[last] - self.firsts[start]).astype(np.int64)
        is_card = (13 <= digit_count) & (digit_count <= 19) & (word_count == 0)
        card_spans = zip(self.firsts[start[is_card]], self.lasts[last[is_card]])
        is_card[is_card.copy()] = [
            is_card_number(self._text[a:b]) for a, b in card_spans
        ]
        left_context = is_adjacent[start] * (
            coarse_shape[start - 1]
            + is_adjacent[start - 1] * 3 * coarse_shape[start - 2]
        )
        right_context = is_adjacent[last + 1] * (
            coarse_shape[last + 1] + is_adjacent[last + 2] * 3 * coarse_shape[last + 2]
        )

        feature_crosses = [
            (),
            (shape_hash, has_large_number),
            (coarse_shape_hash, has_large_number),
            (coarse_shape_hash, digit_count),
            (shape_bitmask, np.minimum(gap_count, 5)),
            (digit_count, word_count > 0),
            (is_card, coarse_shape[start], coarse_shape[last]),
            (shape[start], shape[last], log_length),
            (left_context, coarse_shape[start]),
            (right_context, coarse_shape[last]),
            (shape[last], shape[last + 1]),
            (coarse_shape[last - 1], shape[last], last > start),
            (shape[start - 1], is_adjacent[start]),
            (self._cue[start], coarse_shape[start - 1], coarse_shape[start]),
            (
                self._cue[start],
                coarse_shape[start - 1],
                gap_count > 0,
                coarse_shape[last],
            ),
        ]
        features = np.empty((len(start), len(feature_crosses)), np.int64)
        for index, components in enumerate(feature_crosses):
            hashes = np.full(len(start), index + 1) * _HASH_MULTIPLIER
            for component in components:
                hashes = (hashes ^ hashes >> 31 ^ component) * _HASH_MULTIPLIER
            features[:, index] = hashes >> (64 - FEATURE_BITS) & (2**FEATURE_BITS - 1)
        return Candidates(start, last + 1, features)


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return fine and coarse shape hashes, digit count, and word/large number/cue/anchor flags."""
    digit_count = 0 if token.isalpha() else len(extract_digits(token))
    is_number = digit_count == len(token)
    if is_number:
        shape = f"{min(digit_count, 20)} digits"
        coarse_shape = "number"
    elif token.startswith(ACCESS_KEY_PREFIX) and len(token) == 20:
        shape = coarse_shape = "access key"
    elif digit_count:
        shape = f"{(len(token) - 1).bit_length()} mixed"
        coarse_shape = "mixed"
    elif token.isalnum():
        coarse_shape = "capitalized" if token.istitle() else "word"
        shape = _WORD_TO_CLASS.get(token.lower(), coarse_shape)
    else:
        shape = coarse_shape = token
    return (
        zlib.crc32(shape.encode()),
        zlib.crc32(coarse_shape.encode()),
        digit_count,
        token.isalnum() and not is_number,
        is_number and not is_octet(token),
        shape in CUES,
        digit_count > 0 or shape in ("@", "dot", "access key"),
    )
