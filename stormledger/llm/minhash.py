"""Shingling, MinHash signatures and near-duplicate matching within a block of documents."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stormledger.llm.batches import lengths_to_offsets, split_words

_SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, after ASCII
    lower-casing and splitting on ASCII whitespace; a shorter text is a single shingle. Two texts
    are near duplicates if the Jaccard similarity of their sets is at least ``threshold``.
    Signatures have ``coordinates`` values, and the false negative rate for a pair exactly at the
    threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6

    @cached_property
    def least_matches(self) -> int:
        """Minimum number of matching signature coordinates required to compare two sets."""
        n = self.coordinates
        p = self.threshold
        miss_probability = 0.0
        for matches in range(n):
            miss_probability += (
                math.comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            )
            if miss_probability > self.miss_rate:
                return max(matches, 1)
        return n

    @property
    def prefix_matches(self) -> int:
        """Minimum prefix overlap. Requiring more than one token filters out chance collisions."""
        return min(3, self.least_matches)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return _mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | np.uint64(
            1
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as a sorted array of 64-bit hashes."""
        vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
        vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[codes]
        # ``ngram_hashes[n][i]`` is the hash of the n + 1 words starting at word i.
        ngram_hashes = [word_hashes]
        for length in range(1, self.shingle_words):
            ngram_hashes.append(_mix64(ngram_hashes[-1][:-1]) + word_hashes[length:])
        for start, end in pairwise(offsets.tolist()):
            extra_words = max(min(end - start, self.shingle_words) - 1, 0)
            hashes = np.sort(ngram_hashes[extra_words][start : end - extra_words])
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, where each token encodes a coordinate and its min hash."""
        min_hashes = np.full(self.coordinates, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = (
                self._multipliers[:, None]
                * shingles[start : start + _SHINGLES_PER_STEP]
            )
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return min_hashes.view(np.int64) * self.coordinates + np.arange(
            self.coordinates
        )

    def are_linked(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the candidates that meet the Jaccard threshold. No set may be empty."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        in_query = (
            query.take(np.searchsorted(query, flattened), mode="clip") == flattened
        )
        intersection = np.add.reduceat(
            in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(query) + sizes - intersection
        return intersection * self._ratio.denominator >= union * self._ratio.numerator


class BlockMember(NamedTuple):
    """A document in a block. Its ``prefix`` holds the rarest tokens of its signature."""

    node: int
    prefix: list[int]
    shingles: np.ndarray


class Block:
    """An inverted index over the prefix tokens of a bounded number of documents.

    Only edges that merge two groups are emitted, so the output scales with the number of documents
    rather than pairs. ``is_settled`` means the indexed documents are known to form a single group.
    """

    def __init__(
        self, members: list[BlockMember], is_settled: bool, config: SimilarityConfig
    ):
        self._residents = members
        self._is_settled = is_settled
        self._rule = config
        self._signatures = np.array(
            [config.signature(member.shingles) for member in members]
        )
        self._groups = (
            np.zeros(len(members), int) if is_settled else np.arange(len(members))
        )
        postings = defaultdict(list)
        for index, member in enumerate(members):
            for token in member.prefix:
                postings[token].append(index)
        self._lists = {token: np.array(indices) for token, indices in postings.items()}

    def inner_links(self) -> Iterator[tuple[int, int]]:
        """Yield near-duplicate edges among the indexed documents."""
        for index, member in enumerate([] if self._is_settled else self._residents):
            candidates = self._candidates(member, self._signatures[index])
            yield from self._confirm(
                member, candidates[candidates < index], self._groups[index]
            )

    def links_of(self, probe: BlockMember) -> Iterator[tuple[int, int]]:
        """Return edges between a probe document from another block and the indexed documents."""
        candidates = self._candidates(probe, self._rule.signature(probe.shingles))
        return self._confirm(probe, candidates, group=-1)

    def _candidates(self, member: BlockMember, signature: np.ndarray) -> np.ndarray:
        """Return the indices of documents with enough signature matches, most matches first.

        Only the posting lists of prefix tokens are merged. The longer lists are skipped; matches
        on those tokens are counted from the signatures of documents that pass the prefix filter.
        """
        postings = [
            self._lists[token] for token in member.prefix if token in self._lists
        ]
        if not postings:
            return np.empty(0, int)
        candidates = np.flatnonzero(
            np.bincount(np.concatenate(postings)) >= self._rule.prefix_matches
        )
        matches = (self._signatures[candidates] == signature).sum(axis=1)
        return candidates[
            np.argsort(-matches)[: (matches >= self._rule.least_matches).sum()]
        ]

    def _confirm(
        self, member: BlockMember, candidates: np.ndarray, group: int
    ) -> Iterator[tuple[int, int]]:
        """Verify candidates by exact Jaccard in growing batches, skipping already merged groups."""
        batch_size = 1
        while len(candidates := candidates[self._groups[candidates] != group]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            shingle_sets = [self._residents[index].shingles for index in batch.tolist()]
            for index in batch[self._rule.are_linked(member.shingles, shingle_sets)]:
                matched_group = self._groups[index]
                if matched_group != group:
                    group = matched_group if group < 0 else group
                    self._groups[self._groups == matched_group] = group
                    yield member.node, self._residents[index].node


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
