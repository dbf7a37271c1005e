"""Tests for the quality classifier on held-out labels and prior shrinkage on synthetic sites."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stormledger.llm.inputs import read_table
from stormledger.llm.quality import (
    QualityClassifier,
    fit_classifier,
    fit_and_score_quality,
    score_quality,
    extract_url_levels,
)
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    get_preserved_columns,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_classifier_predicts_held_out_labels(spark, sample_dir):
    documents_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = fit_and_score_quality(documents_df, labels_df.filter("doc_id % 2 = 0"))
    grouped_by_label = scored_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).groupBy("quality")
    keep_rates = dict(
        grouped_by_label.agg(F.avg(F.col("quality_kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_url_priors_resolve_ambiguous_texts_and_shrink_for_sparse_sites(spark):
    class StubClassifier(QualityClassifier):
        def evidence(self, texts):
            return texts.cast(pa.float64())

    texts_by_url = {
        "http://good.example/a/": ["9"] * 60,
        "http://www.Good.example/spam/": ["-9"] * 20,
        "http://fine.example/a/": ["9"] * 45 + ["-9"] * 5,
        "http://bad.example/a/": ["-9"] * 60 + ["9"],
        "http://bad.example/new/": [],
        "http://sparse.example/a/": ["-9"],
        "http://unseen.example/a/": [],
        "no url": [],
    }
    rows = [
        (url, text) for url, texts in texts_by_url.items() for text in [*texts, "0"]
    ]
    documents_df = table(spark, rows, "url string, text string")
    scored_rows = score_quality(
        documents_df, StubClassifier(base_rate=0.5), extract_url_levels(F.col("url"))
    ).collect()
    ambiguous = {
        row.url.removeprefix("http://"): row for row in scored_rows if row.text == "0"
    }
    prior = {url: row.quality_prior for url, row in ambiguous.items()}
    assert (
        ambiguous["good.example/a/"].quality_kept
        and not ambiguous["bad.example/a/"].quality_kept
    )
    assert prior["www.Good.example/spam/"] < 0.3 < 0.9 < prior["good.example/a/"]
    assert (
        prior["bad.example/new/"]
        < prior["sparse.example/a/"]
        < prior["unseen.example/a/"]
    )
    assert (
        prior["unseen.example/a/"]
        == pytest.approx(110 / 200, abs=0.05)
        == prior["no url"]
    )
    assert all(
        row.quality_kept == (row.text == "9") for row in scored_rows if row.text != "0"
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, generate_text(n) if n % 4 else generate_text(n).upper().replace(" ", "!! "))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (900, 1),
    ]
    documents_df = with_clashing_columns(table(spark, rows + EDGE_CASE_DOCUMENTS))
    classifier = fit_classifier(
        documents_df, table(spark, labels, LABEL_SCHEMA), sample_size=50
    )
    scored_df = score_quality(
        documents_df, classifier, [F.col("doc_id") % 3, F.lit(None)]
    )
    scored_rows = scored_df.collect()
    kept_by_id = {row.doc_id: row.quality_kept for row in scored_rows}
    assert len(scored_rows) == len(rows + EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.quality_score <= 1 for row in scored_rows)
    assert all(kept_by_id[n] == (n % 4 > 0) for n in range(80))
    assert [kept_by_id[n] for n in (900, 901, 902, 906, 908)] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert get_preserved_columns(scored_df) == set(CLASHING_NAMES) - {"quality_score"}


def test_keeps_all_texts_when_training_labels_lack_a_class(spark):
    documents_df = table(spark, [(1, generate_text(1)), (2, "$$$ !!!")])
    classifier = fit_classifier(documents_df, table(spark, [(1, 1)], LABEL_SCHEMA))
    assert classifier == fit_classifier(
        table(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_quality(documents_df, classifier, []).filter("quality_kept").count() == 2
    )
    assert (
        score_quality(table(spark, []), classifier, [F.col("doc_id")]).collect() == []
    )
