"""Column and row helpers on small rows the tests build, including nulls."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from troutline.functions.numeric import format_thousands
from troutline.functions.text import level_order
from troutline.functions.time import excel_serial_time
from troutline.operators.ordered import fill_from_next, number_rows, range_starts, rows_at, store_ordered
from troutline.operators.rows import conform_to_template, drop_empty, reconcile, transpose


def test_excel_serial_time(spark):
    df = spark.createDataFrame([("45458.5",), ("1",), ("45458.999994",), ("abc",), (None,)], "s string")
    got = [r.t for r in df.select(excel_serial_time("s").alias("t")).collect()]
    assert got == [
        dt.datetime(2024, 6, 15, 12, 0, 0),
        dt.datetime(1899, 12, 31, 0, 0, 0),
        dt.datetime(2024, 6, 15, 23, 59, 59),
        None,
        None,
    ]


def test_format_thousands(spark):
    df = spark.createDataFrame([(1.2,), (450.0,), (None,)], "x double")
    got = [r.t for r in df.select(format_thousands("x", 15000).alias("t")).collect()]
    assert got == ["18,000", "6,750,000", None]


def test_level_order(spark):
    df = spark.createDataFrame([("low",), ("high",), ("other",), (None,), ("mod",)], "p string")
    asc = [r.p for r in df.orderBy(level_order("p", ["high", "mod", "low"]).asc_nulls_last()).collect()]
    assert asc[:3] == ["high", "mod", "low"]
    desc = [r.p for r in df.orderBy(level_order("p", ["high", "mod", "low"], reverse=True).asc_nulls_last()).collect()]
    assert desc[:3] == ["low", "mod", "high"]


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_fill_from_next(spark, partitions):
    rows = [("a", 1, None), ("a", 2, 5), ("a", 3, None), ("a", 4, 7), ("a", 5, None), ("b", 1, None), ("b", 2, 9)]
    # A long group whose gaps reach over many ranges, and one without any value.
    rows += [("long", i, i if i in (0, 3, 250) else None) for i in range(300)] + [(None, i, None) for i in range(9)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(7)
    got = {(r.g, r.i): r.v for r in fill_from_next(df, ["v"], ["g"], ["i"], partitions).collect()}
    want, following = {}, {}
    for g, i, v in sorted(rows, key=lambda r: (r[0] or "", r[1]), reverse=True):
        following[g] = v if v is not None else following.get(g)
        want[g, i] = following[g]
    assert got == want


@pytest.mark.parametrize("partitions", [1, 2, 9, 50])
def test_number_rows_is_gap_free_with_more_columns(spark, partitions):
    df = spark.range(3000).select("id", F.pmod(F.xxhash64("id"), F.lit(40)).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    numbered = number_rows(df, [F.desc("k"), F.col("id")], "n", partitions)
    for _ in range(2):
        got = [r.id for r in numbered.orderBy("n").collect()]
        assert got == [r.id for r in df.orderBy(F.desc("k"), "id").collect()]
    assert [r.n for r in numbered.select("n").orderBy("n").collect()] == list(range(1, 3001))


def test_rows_at_opens_only_the_ranges_that_hold_them(spark):
    stored = store_ordered(spark.range(1000).select("id", F.lit("x").alias("text")), ["id"], 20)
    starts = range_starts(stored)
    pages = [[r.id for r in rows_at(stored, starts, a, a + 149).collect()] for a in range(1, 1001, 150)]
    assert sorted(sum(pages, [])) == list(range(1000)) and sorted(pages[1]) == list(range(150, 300))
    assert rows_at(stored, starts, 1001, None).count() == rows_at(stored, starts, 9, 8).count() == 0
    assert sorted(r.position for r in rows_at(stored, starts, 998, 2000).collect()) == [998, 999, 1000]
    plan = rows_at(stored, starts, 420, 430)._jdf.queryExecution().executedPlan().toString()
    low, high = re.search(r"PartitionFilters: \[[^\]]*_part#\d+ >= (\d+)[^\]]*_part#\d+ <= (\d+)", plan).groups()
    assert 0 <= int(high) - int(low) <= 1


def test_drop_empty(spark):
    df = spark.createDataFrame([(1, None, "x"), (None, None, None), (2, None, None)], "a int, b string, c string")
    out = drop_empty(df)
    assert out.columns == ["a", "c"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, None)]


def test_reconcile_counts_copies(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (None, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (3, "w"), (None, "z")], "k int, v string")
    got = sorted(tuple(r) for r in reconcile(a, b).collect())
    assert got == [(1, "x", "left"), (2, "y", "left"), (3, "w", "right")]
    assert reconcile(a, a).count() == 0


def test_conform_to_template(spark):
    df = spark.createDataFrame([(1, 2.5, "extra")], "site int, len double, junk string")
    out = conform_to_template(df, ["Site", "length_m", "notes"], {"site": "Site", "len": "length_m"})
    assert out.columns == ["Site", "length_m", "notes"]
    assert tuple(out.first()) == ("1", "2.5", None)
    assert all(t == "string" for _, t in out.dtypes)


def test_transpose(spark):
    rows = [("101", 3.5, "High"), ("102", None, "Low"), (None, 2.0, "Low"), ("102", 4.0, None)]
    out = transpose(spark.createDataFrame(rows, "site string, width double, value string"), "site", ["101", "102", "NA", "103"])
    assert out.columns == ["field", "101", "102", "NA", "103"]
    assert [tuple(r) for r in out.collect()] == [("width", ["3.5"], ["4.0"], ["2.0"], []), ("value", ["High"], ["Low"], ["Low"], [])]


def test_apply_overrides(spark):
    from troutline.operators.rows import apply_overrides

    df = spark.createDataFrame([(1, "High", "a"), (2, "Low", "b"), (None, "Low", "c")], "id int, value string, note string")
    patches = spark.createDataFrame([(2, "Medium", None)], "id int, value string, note string")
    got = sorted((tuple(r) for r in apply_overrides(df, patches, "id").collect()), key=lambda t: (t[0] is None, t[0] or 0))
    assert got == [(1, "High", "a"), (2, "Medium", None), (None, "Low", "c")]


def test_normalize_nulls(spark):
    from troutline.operators.rows import normalize_nulls

    df = spark.createDataFrame([(-9999.0, None), (12.5, "ok"), (None, None)], "elev double, comment string")
    got = [tuple(r) for r in normalize_nulls(df, ["elev"], ["comment"]).collect()]
    assert got == [(None, ""), (12.5, "ok"), (None, "")]


def test_distinct_counts_count_null_as_a_value(spark):
    from troutline.operators.rows import distinct_counts

    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", None)], "s string, n int")
    assert distinct_counts(df, ["s", "n"]) == {"s": 3, "n": 3, "_rows": 3}


def test_full_join_all(spark):
    from troutline.operators.rows import full_join_all

    a = spark.createDataFrame([("CO", 1), ("RB", 2)], "sp string, a int")
    b = spark.createDataFrame([("RB", 20), ("CT", 30)], "sp string, b int")
    c = spark.createDataFrame([("CT", 300)], "sp string, c int")
    got = sorted(tuple(r) for r in full_join_all([a, b, c], ["sp"]).collect())
    assert got == [("CO", 1, None, None), ("CT", None, 30, 300), ("RB", 2, 20, None)]


def test_extend_lookup(spark):
    from troutline.operators.rows import extend_lookup

    codes = spark.createDataFrame([("CO", "Coho"), ("RB", "Rainbow Trout")], "code string, name string")
    out = extend_lookup(codes, [("NFC", "No Fish Caught"), ("CCT", None)])
    assert sorted(tuple(r) for r in out.collect()) == [
        ("CCT", None), ("CO", "Coho"), ("NFC", "No Fish Caught"), ("RB", "Rainbow Trout")
    ]
