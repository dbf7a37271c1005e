"""Tests that the models beat their baselines on the holdout year without data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from stormledger import TableStore
from stormledger.plans import learning
from stormledger.plans.building_sql import ENRICHED_FACTS
from stormledger.plans.events_sql import is_blank, parse_reported_damage
from tests.support import multiset, event, collect_multiset, run_sql, write_tables

EVENT_TYPES = [
    {"event_type": name, "event_category": name} for name in ("Hail", "Flood")
]


def records(sql: str, data_dir: str) -> list[tuple]:
    return list(zip(*run_sql(sql, data_dir).to_pydict().values()))


def read_reported_damage(data_dir: str) -> list[tuple]:
    amount = parse_reported_damage("damage_property")
    columns = f"event_id, source_year, if({amount} >= 0, {amount}, NULL)"
    return records(f"SELECT {columns} FROM storm_events", data_dir)


def test_damage_estimates_beat_the_training_mean(spark, sample_dir, tmp_path):
    estimates = learning.estimate_missing_damage(
        spark, sample_dir, str(tmp_path)
    ).collect()
    train_amounts = [
        usd for _, year, usd in read_reported_damage(sample_dir) if year < 2025
    ]
    train_mean = np.mean([math.log1p(usd) for usd in train_amounts if usd is not None])
    y_true, y_pred = np.log1p(
        [
            (float(r.reported_usd), r.estimated_usd)
            for r in estimates
            if r.reported_usd is not None
        ]
    ).T
    model_rmse, baseline_rmse = (
        math.sqrt(np.mean((y_true - pred) ** 2)) for pred in (y_pred, train_mean)
    )
    assert model_rmse <= 0.95 * baseline_rmse

    scores = TableStore(spark, str(tmp_path)).read("damage_model_scores").first()
    assert (scores.model_rmse, scores.baseline_rmse) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_every_unreported_or_holdout_row_gets_a_finite_estimate(spark, messy_dir):
    estimates = learning.estimate_missing_damage(spark, messy_dir).collect()
    expected = [
        row
        for row in read_reported_damage(messy_dir)
        if row[1] == 2025 or row[2] is None
    ]
    assert Counter(row[:3] for row in estimates) == Counter(expected)
    assert all(0 <= row.estimated_usd < math.inf for row in estimates)


def test_holdout_damage_does_not_leak_into_estimates(spark, tmp_path_factory):
    def collect_estimates(holdout_token: str):
        events = [
            event(str(n), damage_property=f"{n}K", event_narrative="x" * n)
            for n in range(9)
        ]
        events += [
            event("new", source_year=2025, damage_property=holdout_token),
            event("missing"),
        ]
        data_dir = write_tables(tmp_path_factory.mktemp("data"), storm_events=events)
        result = learning.estimate_missing_damage(spark, data_dir)
        return collect_multiset(result, "event_id", "estimated_usd")

    assert collect_estimates("0.00K") == collect_estimates("9B")


@pytest.mark.parametrize("earlier_tokens, estimate", [([], 0), (["2K", "2K"], 2000)])
def test_damage_model_handles_empty_or_constant_training_data(
    spark, tmp_path, earlier_tokens, estimate
):
    events = [event(damage_property=token) for token in earlier_tokens] + [
        event(source_year=2025)
    ]
    estimates = learning.estimate_missing_damage(
        spark, write_tables(tmp_path, storm_events=events)
    )
    assert collect_multiset(estimates, "estimated_usd") == multiset(estimate)


def test_predicted_types_beat_the_majority_class_baseline(spark, sample_dir, tmp_path):
    narrative_rows = records(
        f"""SELECT event_id, event_type, source_year, event_category IS NOT NULL
            FROM storm_events LEFT JOIN event_type_lookup USING (event_type)
            WHERE NOT {is_blank("event_narrative")}""",
        sample_dir,
    )
    label_counts = Counter(
        label for _, label, year, is_known in narrative_rows if is_known and year < 2025
    )
    known_labels = {label for _, label, _, is_known in narrative_rows if is_known}
    predictions = learning.predict_event_type(
        spark, sample_dir, str(tmp_path)
    ).collect()
    assert Counter(r[:2] for r in predictions) == Counter(
        r[:2] for r in narrative_rows if r[2] == 2025
    )
    assert {row.predicted_type for row in predictions} <= set(label_counts)

    eval_rows = [row for row in predictions if row.event_type in known_labels]
    accuracy = np.mean([row.event_type == row.predicted_type for row in eval_rows])
    baseline = np.mean(
        [row.event_type == label_counts.most_common(1)[0][0] for row in eval_rows]
    )
    assert accuracy >= baseline + 0.25

    scores = TableStore(spark, str(tmp_path)).read("event_type_model_scores").first()
    assert (scores.model_accuracy, scores.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


def test_type_model_uses_full_narrative_and_only_known_training_labels(spark, tmp_path):
    train = [
        ("Hail", "Ice stones"),
        ("Flood", "high water"),
        ("flood", "water water"),
    ] * 2
    holdout = [
        ("Hail", "WATER"),
        (None, "WATER"),
        ("Flood", "so " * 9000 + "ice"),
        ("Hail", " "),
    ]
    events = [event(event_type=label, event_narrative=text) for label, text in train]
    events += [
        event(event_type=label, event_narrative=text, source_year=2025)
        for label, text in holdout
    ]
    data_dir = write_tables(
        tmp_path, storm_events=events, event_type_lookup=EVENT_TYPES
    )
    assert collect_multiset(
        learning.predict_event_type(spark, data_dir).drop("event_id")
    ) == multiset(("Hail", "Flood"), (None, "Flood"), ("Flood", "Hail"))


@pytest.mark.parametrize("years, predicted", [([2025], None), ([2024, 2025], "Hail")])
def test_type_model_handles_zero_or_one_training_class(
    spark, tmp_path, years, predicted
):
    events = [event(event_narrative="123", source_year=year) for year in years]
    data_dir = write_tables(
        tmp_path, storm_events=events, event_type_lookup=EVENT_TYPES
    )
    assert collect_multiset(
        learning.predict_event_type(spark, data_dir), "predicted_type"
    ) == multiset(predicted)


def test_zone_clusters_are_compact_and_converged(spark, sample_dir, tmp_path):
    category_counts = defaultdict(Counter)
    facts_sql = f"SELECT state, cz_name, event_category FROM ({ENRICHED_FACTS}) WHERE cz_name NOT NULL"
    for state, name, category in records(facts_sql, sample_dir):
        category_counts[state, name][category] += 1
    zones = learning.cluster_zone_profiles(spark, sample_dir, str(tmp_path)).collect()
    assert Counter(z[:3] for z in zones) == Counter(
        (*z, counts.total()) for z, counts in category_counts.items()
    )

    categories = sorted(set().union(*category_counts.values()))
    profiles = np.array(
        [[category_counts[z[:2]][c] / z.event_count for c in categories] for z in zones]
    )
    cluster_ids = np.array([zone.cluster_id for zone in zones])
    assert set(cluster_ids) == set(range(6))
    centers = np.array([profiles[cluster_ids == n].mean(axis=0) for n in range(6)])
    distances = ((profiles[:, None] - centers) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(zones)), cluster_ids]
    assert [zone.squared_distance for zone in zones] == pytest.approx(
        assigned_distances
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )

    for row in TableStore(spark, str(tmp_path)).read("zone_cluster_centers").collect():
        center = dict(zip(categories, centers[row.cluster_id]))
        assert row.share == pytest.approx(center.get(row.event_category, 0))
        assert row.zone_count == (cluster_ids == row.cluster_id).sum()


@pytest.mark.parametrize("names", [[None], ["A"], ["A", "B", ""]])
def test_fewer_profiles_than_clusters(spark, tmp_path, names):
    events = [
        event(cz_name=name, event_type="Hail" if name else None) for name in names
    ]
    data_dir = write_tables(
        tmp_path, storm_events=events, event_type_lookup=EVENT_TYPES
    )
    zones = learning.cluster_zone_profiles(spark, data_dir)
    assert collect_multiset(zones, "cz_name", "squared_distance") == multiset(
        *((name, 0) for name in names if name is not None)
    )
