"""Tests that compare sketch estimates with values computed from exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from stormledger.llm import fingerprints
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_clashing_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def compare_fingerprints(spark, pairs, k):
    sketches_df = table(spark, pairs, "a string, b string").select(
        "a",
        "b",
        *(fingerprints.sketch(F.col(column), k).alias(column * 2) for column in "ab"),
    )
    sketch_a, sketch_b = F.col("aa"), F.col("bb")
    return sketches_df.select(
        "a",
        "b",
        fingerprints.estimate_jaccard(sketch_a, sketch_b, k),
        fingerprints.estimate_containment(sketch_a, sketch_b, k),
        fingerprints.distinct_shingles(fingerprints.merge(sketch_a, sketch_b, k), k),
    ).collect()


def test_estimates_are_exact_for_small_sets(spark):
    text = generate_text(1, 30)
    pairs = [
        (text, text + " " + generate_text(2, 10)),
        ("A  b", "a\nB"),
        (text, generate_text(3, 30)),
        (text, ""),
    ]
    for a, b, *estimates in compare_fingerprints(spark, pairs, k=64):
        a, b = shingles(a), shingles(b)
        assert estimates == [len(a & b) / len(a | b), len(a & b) / len(a), len(a | b)]
    assert compare_fingerprints(spark, [(None, "")], k=64)[0][2:] == (1, 1, 0)


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (
            f"{generate_text(n, 3000)} {generate_text(-n, 1000 * n)}",
            generate_text(n, 5000),
        )
        for n in range(1, 5)
    ]
    for a, b, jaccard, containment, cardinality in compare_fingerprints(
        spark, pairs, k=512
    ):
        a, b = shingles(a), shingles(b)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=0.07)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.08)
        assert cardinality == pytest.approx(len(a | b), rel=0.15)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(1, 2500).split()
    chunks = [
        (None, " ".join(words[start : start + 504])) for start in range(0, 2500, 500)
    ]
    sketches_df = fingerprints.with_sketches(
        table(spark, [*chunks, (1, " ".join(words)), (2, None)])
    )
    merged = dict(fingerprints.merge_sketches(sketches_df, ["doc_id"]).collect())
    assert merged[None] == merged[1] == sketches_df.filter("doc_id = 1").first().sketch
    assert len(merged[1]) == fingerprints.SKETCH_SIZE and merged[2] == []


def test_sketches_edge_case_documents_without_python_udfs(spark):
    sketches_df = fingerprints.with_sketches(
        with_clashing_columns(table(spark, EDGE_CASE_DOCUMENTS))
    )
    rows = sketches_df.withColumn(
        "hex", fingerprints.sketch_to_hex(F.col("sketch"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert len(row.sketch) == min(len(shingles(row.text)), fingerprints.SKETCH_SIZE)
        assert row.distinct_shingles == pytest.approx(len(shingles(row.text)), rel=0.4)
        assert row.hex == "".join(f"{value:016x}" for value in row.sketch)
    assert "Python" not in sketches_df._jdf.queryExecution().executedPlan().toString()
    assert fingerprints.with_sketches(table(spark, [])).collect() == []
