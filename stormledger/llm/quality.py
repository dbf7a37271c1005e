"""Document quality scoring with hierarchical empirical Bayes.

A classifier computes each text's evidence: the log-likelihood ratio of good versus bad quality. Its
predicted probabilities are aggregated by host and by path. Each host's rate is shrunk towards the
global rate, and each path's towards its host's, with shrinkage set by the between-group variance.
A document's posterior combines its own evidence with the rate of its path.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.batches import to_byte_buffer, map_texts, split_words
from stormledger.operators.columns import unique_column_name
from stormledger.operators.joins import Lookup
from stormledger.workspace import materialize

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*<=>@\\^_`{|}~",
    "\n",
)
# Priors are clamped to [MIN_PRIOR, 1 - MIN_PRIOR] so a site's rate cannot override strong evidence.
MIN_PRIOR = 0.05

_SHORT_WORD, _LONG_WORD = 3, 24
_RIDGE = 0.1
_NEWTON_STEPS = 25
# Bounds on the intraclass correlation (between two documents in the same group).
_LEAST_CORRELATION, _MOST_CORRELATION = 1e-4, 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on surface text features. An unfitted instance gives zero evidence."""

    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    base_rate: float = 1 - MIN_PRIOR

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return the log-likelihood ratio of each text, or null if it has no words."""
        features = _extract_features(texts)
        log_ratios = (
            features[:, : len(self.weights)] @ np.array(self.weights) + self.intercept
        )
        return pa.array(log_ratios, mask=features[:, 0] == 0)


def fit_classifier(
    documents: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> QualityClassifier:
    """Fit a classifier on at most ``sample_size`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); ``documents`` has ``doc_id``
    and ``text``. Label rows with nulls and texts with no words are ignored, and multiple labels per
    document are averaged. Returns an unfitted classifier unless both classes are present.
    """
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("good"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(sample_size)
    )

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return pa.array(_extract_features(texts).tolist(), pa.list_(pa.float64()))

    features_col = map_texts(
        "text", lambda: extract_feature_lists, "array<double>"
    ).alias("features")
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.col("text").rlike(r"\S"))
        .select("doc_id", "good", features_col)
        .orderBy(id_hash, "features")
        .limit(sample_size)
        .collect()
    )
    targets = np.array([row.good for row in sample], float)
    if len(set(targets)) < 2:
        return QualityClassifier()
    weights, intercept = _fit_logistic_regression(
        np.array([row.features for row in sample]), targets
    )
    base_rate = float(targets.mean())
    prior_log_odds = np.log(base_rate / (1 - base_rate))
    return QualityClassifier(
        tuple(weights.tolist()), float(intercept - prior_log_odds), base_rate
    )


def score_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    levels: Sequence[Column],
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``quality_evidence``, ``quality_prior``, ``quality_score`` and ``quality_kept``.

    ``levels`` defines the group hierarchy, coarsest first, e.g. ``extract_url_levels(url)``. The
    prior is the shrunken leave-one-out rate of good documents in a document's finest group. The
    score is the posterior probability that it is good; it is kept if the score is >= ``threshold``.

    Texts that are null or have no words get null evidence, score 0 and are excluded from group
    statistics. A null level forms its own group. Duplicate rows are retained and each is counted,
    and empty input returns no rows. Texts are scanned twice, but shuffled only if there are too
    many groups to broadcast.
    """
    path = F.array(*(level.cast("string") for level in levels)).cast("array<string>")
    evidence = map_texts(text, lambda: classifier.evidence, "double")
    evidence_col = F.col("quality_evidence")
    good_probability = _sigmoid(evidence_col + _logit(F.lit(classifier.base_rate)))
    leaf_stats = materialize(
        documents.select(path.alias("path"), evidence.alias("quality_evidence"))
        .groupBy("path")
        .agg(
            F.count(good_probability).alias("size"),
            F.coalesce(F.sum(good_probability), F.lit(0.0)).alias("good"),
        )
    )
    join_key = unique_column_name(documents, "path")
    group_column = unique_column_name(documents, "group")
    posteriors = _compute_posteriors(leaf_stats, len(levels), classifier.base_rate)
    lookup_df = posteriors.select("path", F.struct("alpha", "total")).toDF(
        join_key, group_column
    )
    joined_df = Lookup.of_stored(lookup_df).join_to(
        documents.withColumn(join_key, path), [join_key]
    )

    leave_one_out_alpha = F.col(group_column).alpha - F.coalesce(
        good_probability, F.lit(0.0)
    )
    rate = leave_one_out_alpha / (
        F.col(group_column).total - evidence_col.isNotNull().cast("int")
    )
    prior = F.least(F.greatest(rate, F.lit(MIN_PRIOR)), F.lit(1 - MIN_PRIOR))
    score = F.coalesce(
        _sigmoid(evidence_col + _logit(F.col("quality_prior"))), F.lit(0.0)
    )
    return (
        joined_df.withColumn("quality_evidence", evidence)
        .withColumn("quality_prior", prior)
        .withColumn("quality_score", score)
        .withColumn("quality_kept", F.col("quality_score") >= threshold)
        .drop(join_key, group_column)
    )


def fit_and_score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and score documents without URLs, using ``source`` as host and ``lang`` as path."""
    classifier = fit_classifier(documents, labels)
    return score_quality(documents, classifier, [F.col("source"), F.col("lang")])


def extract_url_levels(url: Column) -> list[Column]:
    """Return a URL's host (without ``www.``) and top-level directory, or nulls if malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return [
        host,
        F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1),
    ]


def _compute_posteriors(
    leaf_stats: DataFrame, depth: int, base_rate: float
) -> DataFrame:
    """Compute each group's beta posterior at ``depth``: ``alpha`` good documents of ``total``."""
    groups = leaf_stats.groupBy(F.slice("path", 1, depth).alias("path")).agg(
        F.sum("size").alias("size"), F.sum("good").alias("good")
    )
    if depth == 0:
        groups = groups.withColumn("expected", F.lit(base_rate))
        prior_strength = 2.0
    else:
        parents = _compute_posteriors(leaf_stats, depth - 1, base_rate)
        parent_rates = Lookup.of_stored(
            parents.selectExpr("path AS parent", "alpha / total AS expected")
        )
        groups = groups.withColumn("parent", F.slice("path", 1, depth - 1))
        groups = materialize(parent_rates.join_to(groups, ["parent"]))
        prior_strength = _estimate_prior_strength(groups)
    return groups.select(
        "path",
        (F.col("good") + prior_strength * F.col("expected")).alias("alpha"),
        (F.col("size") + prior_strength).alias("total"),
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the parent prior's pseudo-count using the beta-binomial method of moments.

    The prior is strong when groups differ from their parents only by sampling noise. Group
    weights are capped so that one very large site cannot dominate the estimate.
    """
    weight = "least(size - 1, 100)"
    variance = "expected * (1 - expected)"
    excess_variance = f"pow(good / size - expected, 2) - {variance} / size"
    correlation_expr = f"try_divide(sum({weight} * ({excess_variance})), sum({weight} * {variance} * (1 - 1 / size)))"
    correlation = groups.filter("size > 1").selectExpr(correlation_expr).first()[0]
    return 1 / min(max(correlation or 0, _LEAST_CORRELATION), _MOST_CORRELATION) - 1


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: log word count, then square roots of character and word ratios."""
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(CHARACTER_CLASSES) + 1
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[[*characters.encode()]] = class_id
    data, offsets = to_byte_buffer(texts)
    row_ids = np.arange(len(texts))
    byte_counts = np.diff(offsets)
    bin_ids = np.repeat(row_ids * num_classes, byte_counts) + byte_to_class[data]
    characters = np.bincount(bin_ids, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]

    vocabulary, word_ids, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    word_row_ids = np.repeat(row_ids, word_counts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    row_word_keys = word_row_ids * len(vocabulary) + word_ids
    is_consecutive_repeat = np.diff(row_word_keys, prepend=-1) == 0
    is_duplicate = np.diff(np.sort(row_word_keys), prepend=-1) == 0
    masks = (
        is_consecutive_repeat,
        is_duplicate,
        word_lengths <= _SHORT_WORD,
        word_lengths > _LONG_WORD,
    )
    word_stats = np.column_stack(
        [np.bincount(word_row_ids[mask], minlength=len(texts)) for mask in masks]
    )

    # Smooth the denominators so that one unusual word cannot dominate a very short text.
    ratios = np.hstack(
        [
            characters / (byte_counts[:, None] + 60),
            word_stats / (word_counts[:, None] + 10),
        ]
    )
    return np.column_stack([np.log1p(word_counts), np.sqrt(ratios)])


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept using Newton's method with a ridge penalty."""
    feature_means = features.mean(axis=0)
    inputs = np.column_stack([features - feature_means, np.ones(len(targets))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (probabilities - targets) + _RIDGE * weights
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + _RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights[:-1], weights[-1] - feature_means @ weights[:-1]


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
