"""Tests for the profilers on a generic table, and for jobs that have no reference SQL."""

import csv
import io
from collections import Counter
from datetime import datetime

import pytest

from stormledger import TableStore
from stormledger.operators import inference, profiling
from stormledger.plans import exploring, loading, quality
from tests.support import (
    multiset,
    file_name,
    write_landing_file,
    collect_multiset,
    run_sql,
    write_tables,
)

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)

USEFUL_TYPES = {
    "year": "bigint",
    "begin_date_time": "timestamp_ntz",
    "end_date_time": "timestamp_ntz",
    "deaths_direct": "bigint",
    "begin_lat": "double",
    "state": "string",
}


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        (1, "a", MAY),
        (1, "a", JUNE),
        (None, "", None),
        (None, None, MAY),
        (2, "a", MAY),
    ]
    return spark.createDataFrame(rows, "id int, `gauge.name` string, at timestamp_ntz")


def test_shape_and_schema(readings):
    assert collect_multiset(profiling.profile_shape(readings)) == multiset((5, 3))
    assert collect_multiset(profiling.profile_schema(readings)) == multiset(
        (1, "id", "int"), (2, "gauge.name", "string"), (3, "at", "timestamp_ntz")
    )


def test_nulls_duplicates_and_ranges(readings):
    assert collect_multiset(
        profiling.null_counts(readings, readings.columns)
    ) == multiset(("id", 2, 40.0), ("gauge.name", 1, 20.0), ("at", 1, 20.0))
    assert collect_multiset(profiling.duplicate_count(readings, "id")) == multiset(2)
    assert collect_multiset(profiling.time_range(readings, "at")) == multiset(
        (MAY, JUNE, 1)
    )


def test_profiles_columns_of_mixed_types(readings):
    assert collect_multiset(
        profiling.distinct_counts(readings, readings.columns)
    ) == multiset(("id", 2), ("gauge.name", 2), ("at", 2))
    assert collect_multiset(
        profiling.low_information_column_report(readings, readings.columns)
    ) == multiset(
        ("id", 40.0, None, "sparse"),
        ("gauge.name", 40.0, "a", "constant"),
        ("at", 20.0, None, "keep"),
    )
    assert collect_multiset(
        profiling.top_values(readings, ["id", "gauge.name"], top=1)
    ) == multiset(("id", "1", 2, 1), ("gauge.name", "a", 3, 1))


@pytest.mark.parametrize(
    "job, row_count",
    [
        (exploring.column_profile, 51),
        (exploring.junk_column_report, 51),
        (exploring.invalid_value_counts, 13),
        (exploring.redundancy_report, 5),
        (quality.quality_report, 23),
        (quality.layer_summary, 2),
    ],
)
def test_empty_table_produces_complete_report(spark, tmp_path, job, row_count):
    assert len(job(spark, write_tables(tmp_path)).collect()) == row_count


def test_preview_does_not_depend_on_row_order(readings):
    asc_preview = profiling.preview(readings.orderBy("at"), ["id"], n=1)
    desc_preview = profiling.preview(
        readings.orderBy("at", ascending=False), ["id"], n=1
    )
    assert collect_multiset(asc_preview) == collect_multiset(desc_preview)
    assert collect_multiset(asc_preview, "id") == multiset(1)


@pytest.mark.parametrize("n", [5, 40, 1000])
def test_source_preview_returns_lowest_ids_per_year(spark, messy_dir, n):
    expected = run_sql(
        f"""SELECT source_year, event_id FROM storm_events
           QUALIFY row_number() OVER (PARTITION BY source_year ORDER BY event_id) <= {n}""",
        messy_dir,
    )
    preview = exploring.source_preview(spark, messy_dir, rows_per_year=n)
    assert collect_multiset(preview, *expected.schema.names) == Counter(
        zip(*expected.to_pydict().values())
    )


def test_inspect_source_publishes_auxiliary_tables_per_year(
    spark, sample_dir, tmp_path
):
    exploring.inspect_source(spark, sample_dir, target=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    years = range(2022, 2026)
    assert collect_multiset(
        store.read("source_preview"), "source_year"
    ) == dict.fromkeys(years, 5)
    types = dict(
        store.read("source_columns").select("column_name", "data_type").collect()
    )
    assert len(types) == 51 and USEFUL_TYPES.items() <= types.items()
    assert collect_multiset(
        store.read("source_damage_tokens"), "source_year"
    ) == dict.fromkeys(years, 40)
    most_frequent_df = store.read("source_frequencies").filter(
        "column_name = 'event_type' AND rank_no = 1"
    )
    assert collect_multiset(most_frequent_df, "raw_value") == {"Thunderstorm Wind": 4}


def test_infers_narrowest_type_for_each_value_format(spark):
    samples_by_type = {
        "bigint": ["0", "9", " -7 ", "+007", "9223372036854775807"],
        "double": [".5", "5.", "1e3", " -2.50 ", "9223372036854775808"],
        "timestamp_ntz": ["07-may-24 18:42:00"],
        "string": [
            "NaN",
            ":1",
            "9a",
            "2.50K",
            "-",
            ".",
            "\t1",
            "30-FEB-24 00:00:00",
            "NULL",
            "",
        ],
    }
    expected_types, texts = zip(
        *((dtype, text) for dtype, texts in samples_by_type.items() for text in texts)
    )
    df = spark.createDataFrame([texts])
    inferred_types = dict(inference.infer_column_types(df, df.columns).collect())
    assert inferred_types == dict(zip(df.columns, expected_types))


def test_csv_read_merges_file_headers_and_infers_types(spark, tmp_path):
    first_csv = 'ID,SIZE,SEEN,NOTE\r\n1,2,07-MAY-24 18:42:00,"a,\n""b"""\r\n9,short\r\n'
    write_landing_file(tmp_path, file_name(stamp=1), first_csv)
    write_landing_file(tmp_path, file_name(stamp=2), "SIZE,ID,NOTE\n 2.5 ,NULL,7\n")
    write_landing_file(tmp_path, file_name(stamp=3), "")
    write_landing_file(tmp_path, file_name(stamp=4), "ID\n3\n")
    write_landing_file(tmp_path, file_name(stamp=5), "no,header\nat,all\n")
    write_landing_file(tmp_path, "notes.txt", "ID\nnone\n")
    df = loading.read_csv_inferred(spark, "", landing=str(tmp_path)).drop("source_file")
    assert df.columns[6:] == ["bad_record", "unreadable"]
    df = df.select("id", "size", "seen", "note", "no", "header", "bad_record")
    assert [dtype for _, dtype in df.dtypes[:4]] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
    ]
    assert collect_multiset(df) == multiset(
        (1, 2.0, datetime(2024, 5, 7, 18, 42), 'a,\n"b"', None, None, None),
        (None, None, None, None, None, None, "9,short"),
        (None, 2.5, None, "7", None, None, None),
        (3, None, None, None, None, None, None),
        (None, None, None, None, "at", "all", None),
    )


def test_csv_read_skips_temp_files_and_preserves_columns_and_unparsable_values(
    spark, tmp_path
):
    long_name = "x" * 20_000
    header = f'\N{BYTE ORDER MARK}N,"a,b.c",{long_name},n,source_file\n'
    write_landing_file(
        tmp_path, "storms_2024.csv", header + "1,a,b,c,d\n" * 30 + "2O,a,b,c,d"
    )
    write_landing_file(tmp_path, "storms_2025.csv.tmp", header + "3,a,b,c,d")
    df = loading.read_csv_inferred(spark, "", landing=str(tmp_path))
    assert df.columns[:5] == ["n", "a,b.c", long_name, "column_4", "column_5"]
    actual = Counter((row.n, str(row.unreadable)) for row in df.collect())
    assert actual == {(1, "{}"): 30, (None, "{'n': '2O'}"): 1}


def test_empty_folder_produces_empty_table(spark, tmp_path):
    assert loading.read_csv_inferred(spark, "", landing=str(tmp_path)).collect() == []


def test_inferred_table_matches_python_csv_reader(spark, sample_dir):
    expected = Counter()
    for file in run_sql(
        "FROM landing_files WHERE content <> ''", sample_dir
    ).to_pylist():
        if file["file_name"].lower().endswith(".csv"):
            header, *records = csv.reader(io.StringIO(file["content"], newline=""))
            for record in (
                dict(zip(header, r)) for r in records if len(r) == len(header)
            ):
                event_id = int(record["EVENT_ID"]) if record["EVENT_ID"] else None
                expected[event_id, record["EVENT_NARRATIVE"] or None] += 1
    df = loading.read_csv_inferred(spark, sample_dir).filter("bad_record IS NULL")
    assert USEFUL_TYPES.items() <= dict(df.dtypes).items()
    assert collect_multiset(df, "event_id", "event_narrative") == expected
    assert df.count() == expected.total()


def test_invalid_values_within_tolerance_become_null(spark):
    df = spark.createDataFrame([(str(n),) for n in range(19)] + [("2O",)], "n string")
    assert inference.with_inferred_types(df).dtypes == [("n", "string")]
    assert collect_multiset(inference.with_inferred_types(df, 0.05), "n") == multiset(
        *range(19), None
    )
