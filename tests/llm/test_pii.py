"""Tests for PII rules and the span model. All personal data and credentials are synthetic."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormledger.llm import span_model
from stormledger.llm.pii import default_model, detect_pii, fit_model, mask_pii
from stormledger.llm.pii_examples import generate_synthetic_examples
from stormledger.llm.pii_rules import find_rule_spans
from stormledger.llm.segments import FEATURE_BITS, MAX_TOKENS, TokenizedLine
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    table,
    get_preserved_columns,
    with_clashing_columns,
)


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            13 <= len(weighted) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [*"a_@. -(0é", "b.c", "+1", "1.2", "256", "0007", "555 0100"]


@settings(database=None, deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "x@y.z", "1.2.3.4", "4111111111111111"]),
        max_size=14,
    )
)
def test_linear_time_rules_match_reference_implementation(fragments):
    assert find_rule_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_rules_handle_very_long_character_runs():
    text = "a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1 " + "0" * 9000 + "1.2.3.4"
    assert [span.kind for span in find_rule_spans(text)] == ["ip"]


def enumerate_labellings(num_tokens: int, num_kinds: int, min_start: int = 0):
    yield []
    for start in range(min_start, num_tokens):
        for end in range(start + 1, num_tokens + 1):
            for rest in enumerate_labellings(num_tokens, num_kinds, end):
                yield from ([(start, end, kind), *rest] for kind in range(num_kinds))


@pytest.mark.parametrize("seed", range(6))
def test_decoding_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    text = "1 22 333 4444 5a"
    weights = rng.normal(-0.05, 0.3, (2**FEATURE_BITS, 2))
    model = span_model.SpanModel(("x", "y"), weights, rng.normal(0, 1.5, (2, 2)))
    line = TokenizedLine(text)
    ((starts, ends, features),) = line.candidates()
    scores = np.full((1, line.size, MAX_TOKENS, 2), -np.inf)
    scores[0, starts, ends - starts - 1] = weights[features].sum(axis=1)

    def score(entities):
        transition_scores = (
            model.transitions[a[2], b[2]] for a, b in pairwise(entities) if a[1] == b[0]
        )
        return sum(scores[0, a, b - a - 1, kind] for a, b, kind in entities) + sum(
            transition_scores
        )

    labellings = list(enumerate_labellings(line.size, 2))
    best = max(labellings, key=score)
    assert model.find(text) == [
        ("xy"[k], line.firsts[a], line.lasts[b - 1]) for a, b, k in best
    ]
    unnormalized_probs = np.exp([score(entities) for entities in labellings])
    log_alpha, log_beta, _ = span_model._forward_backward(scores, model.transitions)
    assert np.exp(
        log_alpha[0, 1, 1] + scores[0, 1, 1, 1] + log_beta[0, 3, 1]
    ) == pytest.approx(
        unnormalized_probs[[(1, 3, 1) in entities for entities in labellings]].sum()
        / unnormalized_probs.sum()
    )


def test_model_detects_held_out_entities():
    held_out = generate_synthetic_examples(500, seed=1)
    expected = {(text, span) for text, spans in held_out for span in spans}
    predicted = {
        (text, span) for text, _ in held_out for span in default_model().find(text)
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_masks_pii_missed_by_rules_without_false_positives(spark):
    non_pii_text = "Version 2.0 of 2021-03-04 cost $1,250.00 in 1999-2004; the key point, at 10:30."
    expected = {
        "é😀 write to ann.lee@example.com or 10.1.2.3": "é😀 write to [EMAIL] or [IP]",
        "ring (212) 555-0147 today": "ring [PHONE] today",
        "mail annlee at example dot com now": "mail [EMAIL] now",
        "both +1 (212) 555-0147 4111111111111111 here": "both [PHONE] [CARD] here",
        "first\nthen password=0a1b2c3d4e5f6a7b8c and": "first\nthen password=[SECRET] and",
        "ask Dr. Erika Muster, at 12 Sample Street": "ask Dr. [NAME], at [ADDRESS]",
        non_pii_text: non_pii_text,
    }
    masked = dict(mask_pii(table(spark, enumerate(expected))).collect())
    assert [masked[doc_id] for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_overlapping_rule_spans_are_preserved_and_ordered_by_kind(spark):
    detected_df = detect_pii(
        table(spark, [(1, "+4222222222222 or 1.2.3.4@example.com")])
    )
    assert [tuple(span) for span in detected_df.first().pii_spans if span.by_rule] == [
        ("email", 18, 37, True),
        ("ip", 18, 25, True),
        ("card", 1, 14, True),
        ("phone", 0, 14, True),
    ]


def test_edge_case_documents_are_unchanged_and_long_documents_are_fully_scanned(spark):
    long_doc = (1, "word 7 " * 5000 + "call (212) 555-0147")
    documents_df = with_clashing_columns(table(spark, [*EDGE_CASE_DOCUMENTS, long_doc]))
    pii_rows = detect_pii(documents_df).filter("size(pii_spans) > 0").collect()
    assert [(row.doc_id, row.pii_spans[0].end) for row in pii_rows] == [
        (1, len(long_doc[1]))
    ]
    masked_df = mask_pii(documents_df.filter("NOT doc_id <=> 1"))
    assert Counter(map(tuple, masked_df.select("doc_id", "text").collect())) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert get_preserved_columns(masked_df) == get_preserved_columns(documents_df)
    assert detect_pii(table(spark, [])).collect() == []


def test_model_learns_new_entity_kind_from_labelled_rows(spark):
    rows = [
        (f"badge QX-{1000 + n} in room {n}", [("badge", 6, 13)]) for n in range(200)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_model(table(spark, [*rows, (None, None)], schema), sample_size=150)
    assert model.find("lost badge QX-7777 in room 12") == [("badge", 11, 18)]
    assert fit_model(table(spark, [], schema)).find("badge QX-7777") == []
