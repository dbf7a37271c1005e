"""Tests that check near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from stormledger.llm import near_duplicates
from stormledger.llm.minhash import SimilarityConfig
from stormledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stormledger.operators import joins
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    get_preserved_columns,
    with_clashing_columns,
)


def brute_force_duplicates(rows, config: SimilarityConfig) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words, n = (text or "").encode().lower().split(), config.shingle_words
        shingle_sets.append(
            {
                tuple(words[start : start + n])
                for start in range(max(len(words) - n + 1, 1))
            }
            - {()}
        )
    labels, threshold = list(range(len(rows))), Fraction(str(config.threshold))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(a & b)
        if intersection_size and intersection_size >= threshold * (
            len(a) + len(b) - intersection_size
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        member_ids = (
            row[0]
            for row, label in zip(rows, labels)
            if label == doc_label and row[0] is not None
        )
        component_id = min(member_ids, default=None)
        expected[doc_id, len(shingles), component_id, doc_id == component_id] += 1
    return expected


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus() -> list[tuple]:
    """Build a corpus with several patterns of duplication.

    It includes a large cluster near the similarity threshold, a transitive chain, small clusters,
    shared boilerplate and exact duplicates.
    """
    rng = random.Random(5)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randrange(9), rng)
        for _ in range(150)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:40]]
    texts.append(generate_text(2, 100))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        apply_random_edits(generate_text(n % 25 + 10), n % 4, rng) for n in range(75)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + n, 2 + n)}" for n in range(60)
    ]
    texts += [generate_text(4)] * 50 + [
        generate_text(4).upper(),
        "One two",
        "one\tTWO ",
        "É",
        "é",
    ]
    return (
        list(zip(rng.sample(range(-100, 800), len(texts)), texts)) + EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize("rule", [SimilarityConfig(), SimilarityConfig(3, 0.85)])
def test_groups_match_brute_force(spark, rule):
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(table(spark, make_corpus())), rule
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_duplicates(
        make_corpus(), rule
    )


def test_splitting_large_clusters_into_blocks_preserves_groups(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 12 * near_duplicates.DOCUMENT_WEIGHT
    )
    monkeypatch.setattr(near_duplicates, "VISITORS_PER_SHIFT", 20)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    groups_df = find_near_duplicate_groups(
        table(spark, make_corpus()), SimilarityConfig(3, 0.85)
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_duplicates(
        make_corpus(), SimilarityConfig(3, 0.85)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 2))

    rows = enumerate(
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ]
    )
    groups_df = find_near_duplicate_groups(
        table(spark, rows), SimilarityConfig(3, 0.85)
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    duplicates = [
        (950, generate_text(908) + " more"),
        (None, generate_text(908)),
        (None, generate_text(910)),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(table(spark, EDGE_CASE_DOCUMENTS + duplicates))
    )
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter({*EDGE_CASE_DOCUMENTS})
    assert deduped_df.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert get_preserved_columns(deduped_df) == set(CLASHING_NAMES)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
