"""Tests for the column functions on edge cases that SQL engines and source agencies tend to handle differently."""

import math
import random
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import lit

from blotter.functions import arithmetic, calendar, geometry, labels, parsing, text
from blotter.operators.frames import local_frame
from tests.builders import evaluate

# This local time does not exist in the session time zone because of the DST transition.
IN_DAYLIGHT_SAVING_GAP = datetime(2026, 3, 8, 2, 30)

CASES = {
    "iso_time": (
        parsing.iso_time,
        "string",
        {
            "2026-03-08T02:30:00": IN_DAYLIGHT_SAVING_GAP,
            " 2026-03-08 02:30:00.000Z ": IN_DAYLIGHT_SAVING_GAP,
            "2026-01-02T03:04:05.123456+00:00": datetime(2026, 1, 2, 3, 4, 5, 123456),
            "2026-01-02": datetime(2026, 1, 2),
            **dict.fromkeys(
                [
                    None,
                    "",
                    "n/a",
                    "2024",
                    "2024-03",
                    "2026-02-30",
                    "2026-01-02T03:04",
                    "0000-01-01",
                ]
            ),
            **dict.fromkeys(
                [
                    "2026-01-02T24:00:00",
                    "2026-01-02T03:04:05+01:00",
                    "2026-01-02T03:04:05.1234567",
                ]
            ),
        },
    ),
    "epoch_time": (
        parsing.epoch_time,
        "string",
        {
            "1772937000000": IN_DAYLIGHT_SAVING_GAP,
            " 1772937000000.0 ": IN_DAYLIGHT_SAVING_GAP,
            "-1": datetime(1969, 12, 31, 23, 59, 59, 999000),
            "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000),
            **dict.fromkeys(
                [None, "", "253402300800000", "9" * 30, "1.5", "1.7e12", "2026-01-02"]
            ),
        },
    ),
    "number": (
        parsing.number,
        "string",
        {
            " -77.25 ": -77.25,
            "+.5e1": 5.0,
            "0": 0.0,
            **dict.fromkeys(
                [None, "", "38,91", "1d", "0x10", "NaN", "Infinity", "1e999", "-1e999"]
            ),
        },
    ),
    "coordinate": (
        parsing.coordinate,
        "string",
        {"38.9": 38.9, "0": None, "-0.0": None, "x": None},
    ),
    "rounded_count": (
        parsing.rounded_count,
        "string",
        {"2.0": 2, "2.5": 2, "3.5": 4, "2.7": 3, "3e9": None},
    ),
    "whole_number": (
        lambda value: parsing.whole_number(value, "tinyint"),
        "string",
        {"7": 7, "7.0": 7, "7.5": None, "300": None},
    ),
    "unpadded": (text.unpadded, "string", {"  a b  ": "a b", "\ta": "\ta"}),
    "sentence_case": (
        text.sentence_case,
        "string",
        {"MOUNT ÉLAN": "Mount élan", "": "", None: None},
    ),
    "case_key": (text.case_key, "string", {"#cr-26\t1 7": "CR2617", "# -": ""}),
    "address_key": (text.address_key, "string", {" 1  main\r\n\tst ": "1 MAIN ST"}),
    "html_escaped": (
        text.html_escaped,
        "string",
        {"<b>&\"'": "&lt;b&gt;&amp;&quot;&#x27;"},
    ),
    "counted": (
        lambda count: text.counted(count, "case"),
        "int",
        {1: "1 case", 0: "0 cases", 1234: "1,234 cases"},
    ),
    "signed_percent": (
        text.signed_percent,
        "double",
        {4.2: "+4.2%", -0.5: "-0.5%", 0.0: "0.0%", None: "n/a"},
    ),
    "jurisdiction_label": (
        labels.jurisdiction_label,
        "string",
        {"dc": "Washington DC", "DC": "DC", "": "Unknown"},
    ),
    "display_time": (
        calendar.display_time,
        "timestamp_ntz",
        {
            IN_DAYLIGHT_SAVING_GAP: "Mar 8, 2026, 2:30 AM",
            datetime(2026, 6, 7): "Jun 7, 2026, 12:00 AM",
            datetime(2026, 6, 7, 12, 5): "Jun 7, 2026, 12:05 PM",
        },
    ),
    "iso_seconds": (
        calendar.iso_seconds,
        "timestamp_ntz",
        {
            IN_DAYLIGHT_SAVING_GAP: "2026-03-08T02:30:00",
            datetime(2026, 1, 2, 3, 4, 5, 999999): "2026-01-02T03:04:05",
        },
    ),
    "epoch_micros": (
        lambda ts: calendar.from_epoch_micros(calendar.epoch_micros(ts)),
        "timestamp_ntz",
        {
            ts: ts
            for ts in (
                IN_DAYLIGHT_SAVING_GAP,
                datetime(1900, 1, 1, microsecond=1),
                datetime.max,
            )
        },
    ),
    "weekday": (calendar.weekday, "date", {date(2026, 6, 14): 0, date(2026, 6, 20): 6}),
    "daypart": (
        calendar.daypart,
        "int",
        {5: "Night", 6: "Morning", 12: "Afternoon", 21: "Evening", 22: "Night"},
    ),
    "floor_div": (
        lambda value: arithmetic.floor_div(value, 7),
        "bigint",
        {-1: -1, -7: -1, 6: 0, 2**62: 2**62 // 7},
    ),
    "eighths": (
        lambda value: arithmetic.divide_half_even(value, lit(8), 1),
        "int",
        {26: 3.2, 30: 3.8, 25: 3.1, -26: -3.2},
    ),
    "ties_that_no_double_holds": (
        lambda value: arithmetic.divide_half_even(value, lit(200), 2),
        "int",
        {201: 1.0, 535: 2.68},
    ),
    "band": (
        lambda count: arithmetic.DAY_AGAINST_WEEKDAY.of(count, lit(100)),
        "int",
        {116: "higher", 115: "typical", 85: "typical", 84: "quieter", None: "typical"},
    ),
}


@pytest.mark.parametrize(
    ("function", "sql_type", "expected"), CASES.values(), ids=CASES
)
def test_column_function_returns_expected_values(spark, function, sql_type, expected):
    assert evaluate(spark, function, sql_type, expected) == expected


def test_hex_cell_assigns_point_to_nearest_center(spark):
    rng = random.Random(1)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(1000)]
    cells_df = local_frame(spark, "latitude double, longitude double", points).select(
        "*", *geometry.hex_cell()
    )
    for latitude, longitude, q, r in cells_df.collect():
        candidate_cells = product(range(q - 1, q + 2), range(r - 1, r + 2))
        centers = {
            (a, b): (0.534 * math.sqrt(3) * (a + b / 2), 0.801 * b)
            for a, b in candidate_cells
        }
        distances = {
            cell: math.dist(center, (86.6 * longitude, 111.2 * latitude))
            for cell, center in centers.items()
        }
        assert min(distances, key=distances.get) == (q, r)


def test_round_half_up_preserves_extreme_values(spark):
    expected = {
        38.1234565: 38.123457,
        -77.00000049: -77.0,
        1e308: 1e308,
        -math.inf: -math.inf,
        None: None,
    }
    assert (
        evaluate(
            spark, lambda value: arithmetic.round_half_up(value, 6), "double", expected
        )
        == expected
    )
