"""Column functions on small hand-made rows, checked against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicpulse.functions import dates, numeric, text


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_week_monday_matches_python_strptime(spark):
    rows = [(y, w) for y in range(1995, 2031) for w in range(0, 54)]
    got = _eval(spark, rows, "y INT, w INT", dates.week_monday(F.col("y"), F.col("w")))
    for (y, w), monday in zip(rows, got):
        assert monday == dt.datetime.strptime(f"{y} {w} 1", "%Y %W %w").date(), (y, w)


def test_week_label_examples(spark):
    got = _eval(spark, [("2019_02",), ("2019_01",), ("2019_00",), ("2018_01",), ("2019_54",), ("19_02",), (None,)],
                "s STRING", dates.week_label_monday("s"))
    # 2018 starts on a Monday, so its week 1 begins on 1 January.
    assert got == [dt.date(2019, 1, 14), dt.date(2019, 1, 7), dt.date(2018, 12, 31), dt.date(2018, 1, 1), None, None, None]


def test_parse_dmy_accepts_one_or_two_digits_only_with_four_digit_years(spark):
    got = _eval(spark, [("1/2/2019",), ("01/02/2019",), ("31/02/2019",), ("1/2/19",), ("2019-02-01",), ("",)],
                "s STRING", dates.parse_dmy("s"))
    assert got == [dt.date(2019, 2, 1), dt.date(2019, 2, 1), None, None, None, None]


def test_parse_italian_date(spark):
    got = _eval(spark, [("05-MAG-18",), ("31-DIC-16",), ("07/01/2018",), ("5/1/2018",), ("05-XYZ-18",), ("",), (None,)],
                "s STRING", dates.parse_italian_date("s"))
    assert got == [dt.date(2018, 5, 5), dt.date(2016, 12, 31), dt.date(2018, 1, 7), dt.date(2018, 1, 5), None, None, None]


def test_day_of_text_uses_the_written_day(spark):
    got = _eval(spark, [("2021-11-16T00:30:00.000+01:00",), ("2022-06-15",), ("2022-6-15",), ("junk",), (None,)],
                "s STRING", dates.day_of_text("s"))
    # 00:30 at +01:00 is still the 16th as written, although it is the 15th in UTC.
    assert got == [dt.date(2021, 11, 16), dt.date(2022, 6, 15), None, None, None]


def test_epoch_text_day_uses_whole_seconds_in_utc(spark):
    got = _eval(spark, [("1614085399.730911",), ("86399.9",), ("86400",), ("x.1",)], "s STRING", dates.epoch_text_day("s"))
    assert got == [dt.date(2021, 2, 23), dt.date(1970, 1, 1), dt.date(1970, 1, 2), None]


def test_overdue_with_grace_is_the_tuesday_after_the_week(spark):
    # 2022-05-25 is a Wednesday: its week starts Monday 05-23, grace ends Tuesday 05-31.
    got = _eval(spark, [(dt.date(2022, 5, 25), dt.date(2022, 5, 31)), (dt.date(2022, 5, 25), dt.date(2022, 6, 1))],
                "d DATE, a DATE", dates.overdue_with_grace(F.col("d"), F.col("a")))
    assert got == [False, True]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000_000), min_size=1, max_size=40))
def test_round2_even_matches_numpy(spark, cents):
    values = [c / 1000.0 for c in cents]
    got = _eval(spark, [(v,) for v in values], "x DOUBLE", numeric.round2_even(F.col("x")))
    assert got == [float(np.round(v, 2)) for v in values]


def test_array_mean_and_percent(spark):
    got = _eval(spark, [([1.0, 2.0, None],), ([],), (None,)], "a ARRAY<DOUBLE>", numeric.array_mean(F.col("a")))
    assert got == [1.5, None, None]
    got = _eval(spark, [(1, 3), (1, 0)], "a BIGINT, b BIGINT", numeric.percent_2dp(F.col("a"), F.col("b")))
    assert got == [33.33, None]


def test_address_and_uuid_split(spark):
    # Made-up addresses for the test.
    rows = [
        ("anna.rossi@example.test.0b1c2d3e-4f50-6172-8394-a5b6c7d8e9f0",),
        ("anna.rossi@example.test",),
        ("anna.rossi@example.test.0B1C2D3E-4F50-6172-8394-A5B6C7D8E9F0",),
    ]
    addr = _eval(spark, rows, "a STRING", text.address_part("a"))
    uid = _eval(spark, rows, "a STRING", text.uuid_part("a"))
    assert addr == ["anna.rossi@example.test", "anna.rossi@example.test", rows[2][0]]
    assert uid == ["0b1c2d3e-4f50-6172-8394-a5b6c7d8e9f0", None, None]


def test_is_digits_and_blank(spark):
    got = _eval(spark, [("007",), ("-1",), ("1.5",), ("",), (" 1",), (None,)], "s STRING", text.is_digits("s"))
    assert got == [True, False, False, False, False, False]
    got = _eval(spark, [("  ",), ("x",), (None,)], "s STRING", text.is_blank("s"))
    assert got == [True, False, True]
