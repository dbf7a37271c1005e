"""Tests that the CLI maps command-line options to job parameters."""

import pytest

from stormledger import cli
from tests.support import (
    HEADER,
    multiset,
    event,
    write_landing_file,
    collect_multiset,
    write_tables,
)


@pytest.fixture
def data_dir(spark, tmp_path):
    events = [
        event("1"),
        event("9992", state="NEW YORK"),
        event("3", state="OHIO", year="1999"),
    ]
    return write_tables(tmp_path, storm_events=events)


def test_every_job_has_a_help_page(capsys):
    for name, job in cli.discover_jobs().items():
        with pytest.raises(SystemExit) as exc_info:
            cli.main([name, "--help"])
        assert exc_info.value.code == 0
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_parses_list_boolean_and_none_options(spark, data_dir, tmp_path):
    output = str(tmp_path / "out")
    options = [
        "--states",
        "NEW YORK,OHIO",
        "--years",
        "none",
        "--is-test-event",
        "false",
    ]
    assert (
        cli.main(["slice_events", "--data-dir", data_dir, "--output", output, *options])
        == 0
    )
    assert collect_multiset(spark.read.parquet(output), "event_id") == multiset("3")


def test_fail_if_exits_nonzero_on_failed_assertion(data_dir, capsys):
    command = ["quality_report", "--data-dir", data_dir, "--fail-if", "NOT passed"]
    assert cli.main(command) == 1
    assert "accepted_values" in capsys.readouterr().out
    assert cli.main([*command, "--years", "1999,2024"]) == 0


def test_loads_files_with_custom_layout(spark, tmp_path, capsys):
    header = ",".join(reversed(HEADER.split(",")))
    write_landing_file(tmp_path, "gale7_d2022_c20260625.csv", f"{header}\n{',' * 50}\n")
    layout_args = ["--file-prefix", "gale", "--file-header", header]
    check_args = ["--fail-if", "loaded_records <> 1"]
    assert (
        cli.main(
            [
                "landing_load_report",
                "--landing",
                str(tmp_path),
                *layout_args,
                *check_args,
            ]
        )
        == 0
    )
    assert "gale7" in capsys.readouterr().out


def test_missing_table_is_reported_in_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["risk_by_state", "--data-dir", str(tmp_path)])
    assert exc_info.value.code == 2
    assert "storm_events.parquet" in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize(
    "arguments",
    [
        ["risk_by_state"],
        ["risk_by_state", "--data-dir", "x", "--top", "many"],
        ["build_silver", "--data-dir", "x", "--rounding", "up"],
    ],
)
def test_rejects_invalid_arguments_before_running_job(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
