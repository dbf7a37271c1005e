"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from stormledger.operators import joins
from stormledger.plans import building, exploring, preparing, quality, reporting
from stormledger.plans.events import gold_events, silver_events
from stormledger.session import settings


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield capture_plan


def test_gold_plan_has_no_shuffles_joins_or_python_udfs(spark, sample_dir, explain):
    plan = explain(gold_events(spark, sample_dir))
    assert not re.search("Exchange|Join|Python", plan)
    assert "PushedFilters: [In(state" in plan


def test_report_prunes_unused_columns(spark, sample_dir, explain):
    plan = explain(reporting.crop_damage_by_state(spark, sample_dir))
    assert "ReadSchema: struct<state:string,damage_crops:string>" in plan


def test_lookup_predicate_is_pushed_down(spark, sample_dir, explain):
    assert "EqualTo(event_id,77)" in explain(
        reporting.lookup_event(spark, sample_dir, "77")
    )


def test_year_filter_prunes_partitions(spark, sample_dir, tmp_path, explain):
    building.build_gold(spark, sample_dir, str(tmp_path))
    plan = explain(reporting.slice_events(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: \[year#\d+ IN \(2024,2025\)\]", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(begin_datetime", plan)
    report = reporting.risk_by_state(spark, str(tmp_path), years=[2025])
    assert re.search(r"PartitionFilters: .*year#\d+ = 2025", explain(report))


def test_narratives_are_never_a_shuffle_key(spark, sample_dir, explain):
    plan = explain(exploring.repeated_narratives(spark, sample_dir))
    shuffle_keys = re.findall("hashpartitioning.*", plan)
    assert shuffle_keys and not re.search("value#|narrative#", "".join(shuffle_keys))


def test_unique_events_skip_the_shuffle_when_duplicates_exceed_broadcast_threshold(
    spark, sample_dir, explain, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    plan = explain(preparing.dedup_events(spark, sample_dir), "simple")
    assert re.findall("BroadcastHashJoin.*(Left[A-Za-z]+)", plan) == [
        "LeftSemi",
        "LeftAnti",
    ]
    assert len(re.findall(r"hashpartitioning\(event_id", plan)) == 1


@pytest.mark.parametrize("job", [exploring.top_damage_tokens, exploring.source_preview])
def test_top_n_applies_partial_limit_before_the_shuffle(
    spark, sample_dir, explain, job
):
    assert re.search(r"row_number\(\), \d+, Partial", explain(job(spark, sample_dir)))


def test_key_checks_reuse_shuffles(spark, sample_dir, explain):
    assert explain(quality.quality_report(spark, sample_dir)).count("ReadSchema") == 4


@pytest.mark.parametrize(
    "job",
    [
        silver_events,
        gold_events,
        reporting.monthly_trend,
        reporting.slice_events,
        preparing.blanks_to_null,
        exploring.column_profile,
    ],
)
def test_codegen_methods_stay_under_the_jit_size_limit(spark, sample_dir, explain, job):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(job(spark, sample_dir), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000
