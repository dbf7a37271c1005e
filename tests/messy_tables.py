"""Small input tables of edge-case values. All data is synthetic and intentionally corrupted."""

import csv
import random
from datetime import datetime, timedelta

from stormledger.schemas import CASUALTY_COLUMNS, DAMAGE_COLUMNS, SOURCE_COLUMNS
from tests.support import HEADER, csv_line, file_name

BLANKS = [None, "", "  ", "NULL", " NULL "]
EDGE_CASE_NUMBERS = [
    *BLANKS,
    *[
        "null",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1,000",
        "1_0",
        "\t5",
        "5\n",
        "٣",
        ".",
        "-",
        "1e",
    ],
    *[
        "2.50",
        "-2.5",
        " 7 ",
        "+3",
        "007",
        ".5",
        "5.",
        "1e2",
        "25E-1",
        "1e999",
        "9" * 19,
    ],
]
DAMAGE_TOKENS = [
    *BLANKS,
    *[
        "0.00K",
        "0.00K",
        "0",
        "0K",
        "0.00k",
        "0.004",
        "0.005",
        "0.01K",
        "2.50K",
        "0.50M",
        "7.00B",
    ],
    *[
        "1.5k",
        "0.25m",
        "1b",
        "12.75",
        "-1.00K",
        " 3.00K",
        "3 K",
        "1KK",
        "1kK",
        "K2K",
        "1e3K",
    ],
    *[
        "K",
        "abcK",
        "1,000K",
        "1MK",
        "5H",
        "1.00K ",
        "$400",
        "99999999B",
        "1e17",
        "0.000005K",
    ],
]
TIMES = [
    *[f"07-MAY-24 18:{minute}0:00" for minute in range(4)] * 6,
    *[
        f"15-{month}-{year} 12:00:00"
        for month in ("JAN", "jun", "Dec")
        for year in (22, 24, 25)
    ],
    *[
        "13-MAR-22 02:30:00",
        "29-FEB-24 00:00:00",
        "01-MAR-24 00:00:00",
        "01-SEP-25 00:00:00",
    ],
    *[
        "31-DEC-69 23:59:59",
        "01-JAN-70 00:00:00",
        "29-FEB-23 00:00:00",
        "01-JAN-22 24:00:00",
    ],
    *[
        "01-JAN-22 23:59:60",
        "1-JAN-22 00:00:00",
        " 01-JAN-22 00:00:00",
        "01-XYZ-22 00:00:00",
    ],
    *["01-JAN-22 00:00:00\n", "2024-06-01 00:00:00", None, "", "NULL"],
]
NARRATIVES = [
    *BLANKS,
    *["Relayed by a spotter."] * 6,
    *["Relayed by a spotter. ", "relayed by a spotter.", "Café roof", "Café roof"],
    *[
        'He said "duck", then\n\nran\\',
        '"',
        '""',
        ",",
        "\\",
        "#1 \U0001f329",
        "￮",
        "a\r\nb",
    ],
    *["long " * 3000 + "one", "long " * 3000 + "two"],
]
VALUES_BY_COLUMN = {
    "episode_id": ["1"] * 5 + ["2", "3", "03", "4", "", None],
    "state": ["TEXAS"] * 8
    + ["KANSAS", "KANSAS", "OHIO", "IOWA", "UTAH", "MAINE", "OKLAHOMA", "NEW YORK"]
    + ["Texas", "TEXAS ", "GUAM", "LAKE ERIE", "DISTRICT OF COLUMBIA", "", None],
    "year": ["2024", "2025"] * 6
    + ["2022", "2023", "2021", "22", "2023.5", "2O23", "3e9", *BLANKS],
    "event_type": ["Tornado"] * 6
    + ["Hail", "Hail", "Flood", "Storm Surge/Tide", "hail", "Tornado ", "", None]
    + ["￮", "\U0001f329", "O'Brien \\ wind"],
    "cz_fips": ["7", "7", "007", "8", None],
    "cz_name": ["ALDER", "BIRCH", "CEDAR", "", None],
    "cz_timezone": [
        "CST-6",
        "GST10",
        " est-5 ",
        "X+01",
        "CST",
        "-6",
        "CST-123",
        "CST -6",
        None,
    ],
    "begin_date_time": TIMES,
    "end_date_time": TIMES,
    "magnitude_type": ["EG", "MG", "MS", "ES", "eg", "EG ", None],
    "category": [None],
    "tor_other_cz_state": ["TX", "TX", "KS", "tx", None],
    "tor_other_cz_fips": ["7", "8", None],
    "begin_lat": ["0.1", "-0.1", "0.3"] * 9
    + ["90", "-90", "90.01", "35.25", "12", *EDGE_CASE_NUMBERS],
    "begin_lon": ["0.1", "-0.1", "179.9", "-180"] * 9
    + ["180", "180.5", *EDGE_CASE_NUMBERS],
    "episode_narrative": NARRATIVES,
    "event_narrative": NARRATIVES,
    "data_source": ["CSV"] * 12 + BLANKS,
    **dict.fromkeys(CASUALTY_COLUMNS, ["0"] * 40 + ["1", "3000", *EDGE_CASE_NUMBERS]),
    **dict.fromkeys(DAMAGE_COLUMNS, DAMAGE_TOKENS),
}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "storm_events": _events(rng),
        "storm_arrivals": _generate_arrivals(rng),
        "landing_files": _generate_landing_files(rng),
        "state_lookup": [
            {"state": "TEXAS", "state_abbr": "TX", "state_region": "South"},
            {"state": "KANSAS", "state_abbr": "KS", "state_region": "Midwest"},
            {"state": "OHIO", "state_abbr": "OH", "state_region": None},
            {"state": "GUAM", "state_abbr": "TX", "state_region": None},
        ],
        "event_type_lookup": [
            {"event_type": "Tornado", "event_category": "Convective"},
            {"event_type": "Hail", "event_category": "Convective"},
            {"event_type": "Flood", "event_category": "Water"},
            {"event_type": "O'Brien \\ wind", "event_category": "Sailor's \\ lore"},
            {"event_type": "Meteor", "event_category": "Space"},
        ],
    }


def _generate_record(rng: random.Random, num_ids: int) -> dict:
    record = {
        column: rng.choice(VALUES_BY_COLUMN.get(column, EDGE_CASE_NUMBERS))
        for column in SOURCE_COLUMNS
    }
    edge_case_ids = ["1000001"] * 8 + [
        None,
        None,
        "",
        " 1000001",
        "01000001",
        "9991",
        " 9992",
    ]
    use_edge_case_id = rng.random() < 0.4
    return {
        **record,
        "event_id": (
            rng.choice(edge_case_ids)
            if use_edge_case_id
            else str(rng.randrange(num_ids))
        ),
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _events(rng: random.Random) -> list[dict]:
    def add_load_metadata(record: dict, year: int) -> dict:
        day = rng.choice([1, 2])
        file_metadata = {
            "source_file": f"file{day}.csv",
            "loaded_at": datetime(2026, 3, day),
        }
        return {**record, "source_year": year, **file_metadata}

    years = [2021, 2023, 2024, 2025]
    rows = [
        add_load_metadata(_generate_record(rng, 400), rng.choice(years))
        for _ in range(600)
    ]
    unparseable_damage = {
        "state": "ALASKA",
        "damage_property": "abcK",
        "damage_crops": "K",
    }
    rows.append(
        add_load_metadata({**_generate_record(rng, 400), **unparseable_damage}, 2023)
    )
    rows.append(
        add_load_metadata({**_generate_record(rng, 400), "state": "ALABAMA"}, 2025)
    )
    return _with_duplicates(rng, rows)


def _generate_arrivals(rng: random.Random) -> list[dict]:
    rows = []
    for arrival_id in rng.sample(range(-50, 1000), 250):
        issued_at = datetime(2026, 3, 7, 2, 30) + timedelta(
            days=rng.choice([0, 1, 24, 60])
        )
        delay = timedelta(
            hours=rng.choice([0, 22, 24, 900]), microseconds=rng.choice([0, 1])
        )
        timestamps = {"issued_at": issued_at, "arrived_at": issued_at + delay}
        rows.append(
            {**_generate_record(rng, 90), "arrival_id": arrival_id, **timestamps}
        )
    return _with_duplicates(rng, rows)


def _generate_csv(rng: random.Random, records: list[dict]) -> str:
    def choose_line_ending() -> str:
        return rng.choice(["\n", "\r\n"])

    quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    lines = [
        csv_line(record, choose_line_ending(), rng.choice(quoting_modes))
        for record in records
    ]
    lines += [
        text + choose_line_ending()
        for text in ("", "", "   ", '""', '1,"x\ny"', "," * 50, "," * 51)
    ]
    text = HEADER + choose_line_ending() + "".join(_with_duplicates(rng, lines))
    return text.rstrip("\r\n") if rng.random() < 0.5 else text


def _generate_landing_files(rng: random.Random) -> list[dict]:
    files = {}
    for feed, year in (("1", 2023), ("1", 2024), ("01", 2024), ("1234", 2024)):
        records = [_generate_record(rng, 25) for _ in range(20)]
        for stamp in (1, 3, 5):
            files[file_name(year, stamp, feed)] = _generate_csv(
                rng, rng.sample(records, 15)
            )
    base_csv = files[file_name()]
    files |= {
        file_name(2024, 2): HEADER + "\n" + "," * 50,
        file_name(2024, 6): HEADER,
        file_name(2024, 7): HEADER + "\r\n\r\n\n",
        file_name(2024, 8): "",
        file_name(2023, 9): HEADER
        + "\n"
        + csv_line({"event_id": "5", "state": "GUAM"}),
        file_name(2020, 1): HEADER + "\n",
        file_name(2019, 1): base_csv.replace(
            "EVENT_ID,EPISODE_ID", "EPISODE_ID,EVENT_ID"
        ),
        file_name(2019, 2): base_csv.replace("EVENT_ID", '"EVENT_ID"'),
        file_name(2019, 3): base_csv.replace("DATA_SOURCE", "DATA_SOURCE,EXTRA"),
        file_name(2019, 4): base_csv.lower(),
        file_name(2019, 5): "\n" + base_csv,
        file_name(2019, 6): "﻿" + base_csv,
    }
    edge_case_names = [
        "_SUCCESS",
        ".hidden",
        "a:b [1] {x} 5%.csv",
        "né.csv.gz",
        file_name().upper(),
    ]
    files |= dict.fromkeys([file_name() + ".tmp", *edge_case_names], base_csv)
    base_modified_at = datetime(2023, 3, 12, 2, 30, 0, 123456)
    return [
        {
            "file_name": name,
            "modified_at": base_modified_at
            + timedelta(days=rng.choice([0, 30, 400, 900])),
            "content": content,
        }
        for name, content in files.items()
    ]
