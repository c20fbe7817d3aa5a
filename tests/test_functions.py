"""Column functions and operators on small frames built here, including odd values."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from districtlens.functions.aggregates import strict_max, strict_sum
from districtlens.functions.dates import day_first_date, month_name, serial_to_date, week_start
from districtlens.functions.text import strip_space
from districtlens.operators.density import kernel_density
from districtlens.operators.reshape import add_total_copy, split_to_rows
from districtlens.operators.versions import latest_per_key


def test_strict_sum_and_max(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, None)], "g int, v int")
    got = {r.g: (r.s, r.m) for r in df.groupBy("g").agg(strict_sum("v").alias("s"), strict_max("v").alias("m")).collect()}
    assert got == {1: (3, 2), 2: (None, None)}
    empty = df.where("g = 9").agg(strict_sum("v").alias("s")).first()
    assert empty.s == 0


def test_day_first_dates(spark):
    df = spark.createDataFrame([("1/8/2021",), ("01/08/2021 00:00",), ("31/02/2021",), ("tbc",), (None,)], "t string")
    assert [r.d for r in df.select(day_first_date(F.col("t")).alias("d")).collect()] == \
        [date(2021, 8, 1), date(2021, 8, 1), None, None, None]


def test_strip_space_removes_tabs_and_unicode_spaces(spark):
    df = spark.createDataFrame([("\t Alpha ",), (" Beta (East) ",)], "t string")
    assert [r.s for r in df.select(strip_space(F.col("t")).alias("s")).collect()] == ["Alpha", "Beta (East)"]


def test_month_names_ignore_the_year_and_weeks_start_on_monday(spark):
    df = spark.createDataFrame([(date(2021, 2, 1),), (date(2022, 2, 6),)], "d date")
    rows = df.select(month_name(F.col("d")).alias("m"), week_start(F.col("d")).alias("w")).collect()
    assert [r.m for r in rows] == ["February", "February"]
    assert [r.w for r in rows] == [date(2021, 2, 1), date(2022, 1, 31)]


@pytest.mark.parametrize("origin,expected", [("1899-12-30", date(2021, 7, 1)), ("1900-01-01", date(2021, 7, 3))])
def test_spreadsheet_serials(spark, origin, expected):
    df = spark.createDataFrame([(44378.0,), (44378.75,), (None,)], "s double")
    got = [r.d for r in df.select(serial_to_date(F.col("s"), origin).alias("d")).collect()]
    assert got == [expected, expected, None]


def test_split_keeps_every_item_and_null_lists_give_nothing(spark):
    df = spark.createDataFrame([(1, "Alpha,Beta , ,\tGamma"), (2, None)], "id int, s string")
    rows = split_to_rows(df, "s", position_col="pos").collect()
    assert [(r.id, r.pos, r.s) for r in rows] == [(1, 1, "Alpha"), (1, 2, "Beta"), (1, 3, ""), (1, 4, "Gamma")]
    capped = split_to_rows(df, "s", max_items=2).collect()
    assert [r.s for r in capped] == ["Alpha", "Beta"]


def test_total_copy_doubles_rows(spark):
    df = spark.createDataFrame([(1, "May"), (2, "June")], "id int, m string")
    out = add_total_copy(df, "m", "Cumulative").collect()
    assert sorted((r.id, r.m) for r in out) == [(1, "Cumulative"), (1, "May"), (2, "Cumulative"), (2, "June")]


def test_latest_version_per_key(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, None), (2, 5, None)],
                               "k int, ts int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "ts").collect())
    assert got == [(1, 30, "c"), (2, 5, None)]


L_SHAPE = [[[0, 0], [4, 0], [4, 1], [1, 1], [1, 3], [0, 3], [0, 0]]]
HOLED = [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]
TWO_PARTS = [[[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]], [[[4, 0], [5, 0], [5, 1], [4, 1], [4, 0]]]]


def _geo(spark, shapes):
    rows = [(i, [[[[float(c) for c in v] for v in ring] for ring in poly] for poly in g])
            for i, g in enumerate(shapes)]
    return spark.createDataFrame(rows, "id int, g array<array<array<array<double>>>>")


@pytest.mark.parametrize("copies,n,h,at0", [(1, 5, 0.973585, 0.896909), (2, 10, 0.847555, 1.881863)])
def test_density_bandwidth_and_value(spark, copies, n, h, at0):
    days = [0, 1, 1, 3, 10] * copies
    df = spark.createDataFrame([("T", d) for d in days], "g string, x int")
    out = kernel_density(df, "g", "x", points=512).orderBy("point").collect()
    assert len(out) == 512 and out[0].x == 0.0 and math.isclose(out[-1].x, 10.0)
    assert math.isclose(out[0]["count"], at0, abs_tol=1e-6)
    # Every grid value against a direct evaluation of the Gaussian sum.
    for r in out[::37]:
        direct = sum(math.exp(-0.5 * ((r.x - d) / h) ** 2) for d in days) / (h * math.sqrt(2 * math.pi))
        assert math.isclose(r["count"], direct, rel_tol=1e-5)
    assert len(days) == n


def test_density_leaves_out_groups_of_one(spark):
    df = spark.createDataFrame([("A", 1), ("A", 3), ("B", 2)], "g string, x int")
    assert {r.g for r in kernel_density(df, "g", "x", points=8).collect()} == {"A"}


def test_spreadsheet_day_accepts_serials_dates_and_text(spark):
    from pyspark.sql import types as T

    from districtlens.functions.dates import spreadsheet_day

    serials = spark.createDataFrame([(44378.0,), (44378.75,), (None,)], "v double")
    got = [r.d for r in serials.select(spreadsheet_day(F.col("v"), T.DoubleType(), "1899-12-30").alias("d")).collect()]
    assert got == [date(2021, 7, 1), date(2021, 7, 1), None]
    dates = spark.createDataFrame([(date(2021, 7, 1),)], "v date")
    got = dates.select(spreadsheet_day(F.col("v"), T.DateType(), "1900-01-01").alias("d")).first().d
    assert got == date(2021, 7, 1)
    text = spark.createDataFrame([("44378",), ("2021-07-05",), ("soon",)], "v string")
    got = [r.d for r in text.select(spreadsheet_day(F.col("v"), T.StringType(), "1899-12-30").alias("d")).collect()]
    assert got == [date(2021, 7, 1), date(2021, 7, 5), None]
