"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over lines of text.

A segmentation splits a line into entities and single non-entity tokens, which score 0. An entity's
score is the sum of its span-level feature weights for its type, plus a transition weight if it
directly follows another entity. Dynamic programming sums over all segmentations during training and
finds the best one at inference, so boundaries and entity types are predicted jointly.
"""

import random
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from stormledger.llm.pii_rules import Span
from stormledger.llm.segments import (
    ANCHOR_PATTERN,
    FEATURE_BITS,
    MAX_TOKENS,
    Candidates,
    TokenizedLine,
)

_ANCHOR = re.compile(ANCHOR_PATTERN)
_LINES_PER_STEP = 32
_LEARNING_RATE = 0.5


class _Path(NamedTuple):
    """The best segmentation ending in a given entity, with a backpointer to the previous one."""

    score: float
    start: int = 0
    end: int = -1
    kind: int = 0
    earlier: "_Path | None" = None


class _Example(NamedTuple):
    size: int
    candidates: Candidates
    # (candidate index, entity type index) for each ground-truth entity.
    truth: list[tuple[int, int]]


@dataclass
class SpanModel:
    """Feature weights per entity type, and transition weights between adjacent entity types."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls, labelled_texts: Sequence[tuple[str, list[Span]]], epochs: int = 3
    ) -> "SpanModel":
        """Maximize the conditional likelihood with AdaGrad, ignoring spans with no candidate."""
        kinds = tuple(
            sorted({span.kind for _, spans in labelled_texts for span in spans})
        )
        shapes = (2**FEATURE_BITS, len(kinds)), (len(kinds), len(kinds))
        model = cls(kinds, *(np.zeros(shape, np.float32) for shape in shapes))
        weight_accum, transition_accum = (np.full(shape, 0.1) for shape in shapes)
        examples = list(_iter_training_examples(labelled_texts, kinds))
        rng = random.Random(0)
        for _ in range(epochs if kinds else 0):
            rng.shuffle(examples)
            for batch in batched(examples, _LINES_PER_STEP):
                feature_ids, weight_grad, transition_grad = model._gradient(batch)
                weight_accum[feature_ids] += weight_grad**2
                transition_accum += transition_grad**2
                model.weights[feature_ids] -= (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[feature_ids])
                )
                model.transitions -= (
                    _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
                )
        return model

    def find(self, text: str) -> list[Span]:
        """Return the entity spans in the most probable segmentation of the full text."""
        spans = []
        for offset, line in _iter_anchored_lines(text):
            path = self._best_path(line)
            while path.earlier:
                start = line.firsts[path.start]
                end = line.lasts[path.end - 1]
                spans.append(
                    Span(self.kinds[path.kind], offset + int(start), offset + int(end))
                )
                path = path.earlier
        return sorted(spans, key=lambda span: span.start)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features.T].sum(axis=0)

    def _best_path(self, line: TokenizedLine) -> _Path:
        # Prune entities that cannot improve a path even with the best transitions on both sides.
        prune_threshold = -2 * self.transitions.max(initial=0)
        entities = []
        for starts, ends, features in line.candidates():
            scores = self._scores(features)
            rows, kinds = np.nonzero(scores > prune_threshold)
            columns = ends[rows], starts[rows], kinds, scores[rows, kinds]
            entities += zip(*(column.tolist() for column in columns))

        best_paths = [_Path(0.0)]
        paths_by_end = defaultdict(list)
        for end, start, kind, score in sorted(entities):
            prev_path = best_paths[
                bisect_left(best_paths, start, key=lambda path: path.end) - 1
            ]
            prefix_score = prev_path.score
            for adjacent in paths_by_end[start]:
                adjacent_score = adjacent.score + float(
                    self.transitions[adjacent.kind, kind]
                )
                if adjacent_score > prefix_score:
                    prev_path, prefix_score = adjacent, adjacent_score
            path = _Path(prefix_score + score, start, end, kind, prev_path)
            paths_by_end[end].append(path)
            if path.score > best_paths[-1].score:
                best_paths.append(path)
        return best_paths[-1]

    def _gradient(
        self, batch: Sequence[_Example]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature ids, their gradients and the transition gradients.

        Each gradient is the expected count minus the observed count.
        """
        candidate_counts = [len(example.candidates.starts) for example in batch]
        line_ids = np.repeat(np.arange(len(batch)), candidate_counts)
        starts, ends, features = map(
            np.concatenate, zip(*(example.candidates for example in batch))
        )
        seq_len = max(example.size for example in batch)
        scores = np.full((len(batch), seq_len, MAX_TOKENS, len(self.kinds)), -np.inf)
        scores[line_ids, starts, ends - starts - 1] = span_scores = self._scores(
            features
        )

        alpha_start, beta_end, transition_grad = _forward_backward(
            scores, self.transitions
        )
        residuals = np.exp(
            alpha_start[line_ids, starts] + span_scores + beta_end[line_ids, ends]
        )
        for offset, example in zip(np.cumsum([0, *candidate_counts]), batch):
            for index, kind in example.truth:
                residuals[offset + index, kind] -= 1
            for (prev_index, prev_kind), (next_index, next_kind) in pairwise(
                example.truth
            ):
                if ends[offset + prev_index] == starts[offset + next_index]:
                    transition_grad[prev_kind, next_kind] -= 1

        feature_ids, inverse = np.unique(features.ravel(), return_inverse=True)
        grads = [
            np.bincount(inverse, np.repeat(column, features.shape[1]))
            for column in residuals.T
        ]
        return feature_ids, np.column_stack(grads), transition_grad


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marginalize over all segmentations, given ``scores[line, start, length - 1, kind]``.

    Returns the forward log scores at entity starts, the backward log scores at entity ends
    normalized by the partition function, and the expected count of each transition.
    """
    num_lines, seq_len, _, num_kinds = scores.shape
    logsumexp = np.logaddexp.reduce
    # The extra last state means that the most recent token is outside any entity.
    padded_transitions = np.pad(transitions, (0, 1))
    alpha_end = np.full((num_lines, seq_len + MAX_TOKENS, num_kinds + 1), -np.inf)
    alpha_start = alpha_end.copy()
    beta_start = alpha_end.copy()
    beta_end = alpha_end.copy()
    alpha_end[:, 0, -1] = beta_end[:, seq_len] = 0
    for pos in range(seq_len):
        alpha_start[:, pos] = logsumexp(
            alpha_end[:, pos, :, None] + padded_transitions, axis=1
        )
        window = alpha_end[:, pos + 1 : pos + 1 + MAX_TOKENS, :-1]
        np.logaddexp(
            window, alpha_start[:, pos, None, :-1] + scores[:, pos], out=window
        )
        alpha_end[:, pos + 1, -1] = alpha_start[:, pos, -1]
    for pos in reversed(range(seq_len)):
        window = beta_end[:, pos + 1 : pos + 1 + MAX_TOKENS, :-1]
        beta_start[:, pos, :-1] = logsumexp(scores[:, pos] + window, axis=1)
        beta_start[:, pos, -1] = beta_end[:, pos + 1, -1]
        beta_end[:, pos] = logsumexp(
            padded_transitions + beta_start[:, pos, None, :], axis=2
        )
    log_z = beta_end[:, :1, -1:]
    marginals = np.exp(
        (alpha_end - log_z)[..., :-1, None] + transitions + beta_start[..., None, :-1]
    )
    return (
        alpha_start[..., :-1],
        (beta_end - log_z)[..., :-1],
        marginals.sum(axis=(0, 1)),
    )


def _iter_anchored_lines(text: str) -> Iterator[tuple[int, TokenizedLine]]:
    offset = 0
    for line in text.split("\n"):
        if _ANCHOR.search(line):
            yield offset, TokenizedLine(line)
        offset += len(line) + 1


def _iter_training_examples(
    labelled_texts: Iterable[tuple[str, list[Span]]], kinds: tuple
) -> Iterator[_Example]:
    for text, spans in labelled_texts:
        kind_by_bounds = {
            (span.start, span.end): kinds.index(span.kind) for span in spans
        }
        for offset, line in _iter_anchored_lines(text):
            candidates = Candidates(*map(np.concatenate, zip(*line.candidates())))
            char_starts = offset + line.firsts[candidates.starts]
            char_ends = offset + line.lasts[candidates.ends - 1]
            indexed_bounds = enumerate(zip(char_starts.tolist(), char_ends.tolist()))
            labels = [
                (index, kind_by_bounds[bounds])
                for index, bounds in indexed_bounds
                if bounds in kind_by_bounds
            ]
            if len(candidates.starts):
                yield _Example(line.size, candidates, labels)
