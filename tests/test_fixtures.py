"""Hand-worked cases of the drop persistence rules, month numbers and report lines."""

from __future__ import annotations

import math

import pytest
from table_folders import data_root
from pyspark.sql import functions as F

from meterlens.functions.columns import cycle_date, month_index, month_label, parse_amount
from meterlens.operators import cycles, drops
from meterlens.plans import reports

NAN = math.nan

# series in order, then (dropped, underneath, percentage) or None when the line does not qualify
SERIES = [
    ("sustained drop", [12, 15, 3, 4], (1, 1, 100)),
    ("rebound", [12, 3, 14, 15], (1, 0, 0)),
    ("drop in the last cycle", [12, 15, 3], (0, 0, 0)),
    ("one of two sustained", [12, 3, 4, 15, 2, 16], (2, 1, 50)),
    ("percentage truncates", [12, 3, 4, 12, 3, 4, 12, 3, 12], (3, 2, 66)),
    ("exactly 10 hides a drop", [12, 15, 10, 3, 4], (0, 0, 0)),
    ("exactly 10 is not low", [12, 15, 3, 10], (1, 0, 0)),
    ("exactly 10 is not high", [10, 10, 12, 3, 4], None),
    ("long low run counts once", [12, 15, 3, 4, 5, 6], (1, 1, 100)),
    ("second high after the drop", [12, 3, 4, 15], (1, 1, 100)),
    ("only one high", [12, 3, 4], None),
    ("single cycle", [12], None),
    ("always high", [11, 12], (0, 0, 0)),
    ("zero and negative are low", [12, 15, 0, -1], (1, 1, 100)),
    ("NaN is neutral", [12, 15, NAN, 3, 4], (0, 0, 0)),
    ("null is neutral", [12, 15, None, 3, 4], (0, 0, 0)),
]


def series_cycles(spark):
    rows = []
    for name, values, _ in SERIES:
        for i, v in enumerate(values):
            rows.append((name, f"c{i:02d}", i + 1, None, None if v is None else float(v)))
    return spark.createDataFrame(
        rows, "line_number string, cycle string, month_index bigint, cycle_date date, gigabytes double"
    )


def test_series_cases(spark):
    got = {r.line_number: r for r in drops.drop_persistence(series_cycles(spark)).collect()}
    for name, values, want in SERIES:
        if want is None:
            assert name not in got, name
            continue
        row = got[name]
        assert (row.dropped, row.underneath, row.percentage) == want, name
        assert len(row.gigabytes) == len(values)


def test_drop_events_count_matches_dropped(spark):
    c = series_cycles(spark)
    result = {r.line_number: r.dropped for r in drops.drop_persistence(c).collect()}
    events = drops.drop_events(c).groupBy("line_number").count().collect()
    assert {r.line_number: r["count"] for r in events} == {k: v for k, v in result.items() if v}
    sustained = drops.sustained_drop_events(c).groupBy("line_number").count().collect()
    under = {r.line_number: r.underneath for r in drops.drop_persistence(c).collect()}
    assert {r.line_number: r["count"] for r in sustained} == {k: v for k, v in under.items() if v}


def item(cycle, used, description="Monthly Data Plan", line="2025550100"):
    return (None, cycle, "1", line, "Data", "2021-01-01", "Usage", description, "", "", "", used, None, None)


USAGE_SCHEMA = (
    "general_id string, rd_bill_cycle_date string, rd_account_number string, rd_wireless_number string, "
    "rd_item_category string, rd_date string, rd_item_type string, rd_item_description string, "
    "rd_share_description string, rd_usage_period string, rd_allowance string, rd_used string, "
    "pd_used_in_bytes decimal(38,9), pd_used int"
)

BILLS = [
    (
        "sum and filter",
        [("Jan 15, 2021", "6"), ("Jan 15, 2021", "6.0"), ("Feb 15, 2021", "15"), ("Mar 15, 2021", "3"),
         ("Mar 15, 2021", "99", "monthly data plan"), ("Apr 15, 2021", "4")],
        [12.0, 15.0, 3.0, 4.0], (1, 1, 100),
    ),
    (
        "gaps",
        [("Jan 15, 2021", "12.0"), ("Feb 15, 2021", "15"), ("Jun 15, 2021", "3"), ("Nov 15, 2021", "4")],
        [12.0, 15.0, 3.0, 4.0], (1, 1, 100),
    ),
    (
        "year end",
        [("Nov 15, 2020", "12.0"), ("Dec 15, 2020", "15"), ("Jan 15, 2021", "3"), ("Feb 15, 2021", "4")],
        [3.0, 4.0, 12.0, 15.0], (0, 0, 0),
    ),
    (
        "two cycles in a month",
        [("Jan 5, 2021", "12.0"), ("Jan 31, 2021", "13"), ("Feb 15, 2021", "3"), ("Mar 15, 2021", "4")],
        [12.0, 13.0, 3.0, 4.0], (1, 1, 100),
    ),
    (
        "non-numeric item",
        [("Jan 15, 2021", "12"), ("Feb 15, 2021", "15"), ("Mar 15, 2021", "3"), ("Mar 15, 2021", "--"),
         ("Apr 15, 2021", "4")],
        [12.0, 15.0, 3.0, 4.0], (1, 1, 100),
    ),
    (
        "null sum",
        [("Jan 15, 2021", "12"), ("Feb 15, 2021", "15"), ("Mar 15, 2021", "--"), ("Apr 15, 2021", "3"),
         ("May 15, 2021", "4")],
        [12.0, 15.0, None, 3.0, 4.0], (0, 0, 0),
    ),
    (
        "exact sum of 10",
        [("Jan 15, 2021", "12"), ("Feb 15, 2021", "15"), ("Mar 15, 2021", "0.1"), ("Mar 15, 2021", "8.2"),
         ("Mar 15, 2021", "1.7"), ("Apr 15, 2021", "4")],
        [12.0, 15.0, 10.0, 4.0], (0, 0, 0),
    ),
]


@pytest.mark.parametrize("name,items,series,want", BILLS, ids=[b[0] for b in BILLS])
def test_bill_item_cases(spark, name, items, series, want):
    rows = [item(c, u, *(rest or ())) for c, u, *rest in items]
    usage = spark.createDataFrame(rows, USAGE_SCHEMA)
    result = drops.drop_persistence(cycles.cycle_usage(usage)).collect()
    assert len(result) == 1
    r = result[0]
    assert r.gigabytes == series
    assert (r.dropped, r.underneath, r.percentage) == want


def test_year_end_in_calendar_order(spark):
    _, items, _, _ = BILLS[2]
    usage = spark.createDataFrame([item(c, u) for c, u in items], USAGE_SCHEMA)
    r = drops.drop_persistence(cycles.cycle_usage(usage), order=drops.CALENDAR_ORDER).first()
    assert r.gigabytes == [12.0, 15.0, 3.0, 4.0]
    assert (r.dropped, r.underneath, r.percentage) == (1, 1, 100)


MONTHS = [
    ("Jan 15, 2021", "JAN", 1),
    ("september 2021", "SEP", 9),
    ("DEC", "DEC", 12),
    ("2021-03-15", "202", 1),
    (" Jul 15, 2021", " JU", 6),
    ("", "", 1),
    (None, None, None),
]


def test_month_cases(spark):
    df = spark.createDataFrame([(m[0],) for m in MONTHS], "cycle string")
    got = [(r.cycle, r.m, r.i) for r in df.select("cycle", month_label("cycle").alias("m"), month_index("cycle").alias("i")).collect()]
    assert sorted(got, key=repr) == sorted(MONTHS, key=repr)


def test_cycle_dates_are_strict(spark):
    texts = ["Mar 5, 2022", "Feb 29, 2024", "Feb 29, 2023", "Mar 05, 2022", "mar 5, 2022", " Mar 5, 2022", "2022-03-05", "5 Mar 2022"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", cycle_date("t").alias("d")).collect()}
    assert got["Mar 5, 2022"].isoformat() == "2022-03-05"
    assert got["Feb 29, 2024"].isoformat() == "2024-02-29"
    assert all(got[t] is None for t in texts[2:])


def test_amounts(spark):
    # made-up usage texts for the test, covering the unreadable forms
    texts = {"12": 12, " 3.5 ": 3.5, "-1.25": -1.25, "1e3": 1000, "--": None, "": None, "N/A": None,
             "NaN": None, "Infinity": None, "1,024.5": None, "12.5GB": None, ".5": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.a for r in df.select("t", parse_amount("t").alias("a")).collect()}
    for t, want in texts.items():
        assert (got[t] is None) if want is None else float(got[t]) == want, t


def test_report_lines(spark):
    result = spark.createDataFrame(
        [("2025550100", [12.0, 15.0, 3.0, 4.0], 1, 1, 100), (None, [10000000.0, 0.0001, None], 0, 0, 0)],
        "line_number string, gigabytes array<double>, dropped int, underneath int, percentage int",
    )
    summary = sorted(r.text for r in reports.summary_lines(result).collect())
    assert summary == ["2025550100 | 100%", "null | 0%"]
    detail = sorted(r.text for r in reports.detail_lines(result).collect())
    assert detail == [
        "2025550100 | [12.0, 15.0, 3.0, 4.0] | 1 | 1 | 100%",
        "null | [1.0E7, 1.0E-4, null] | 0 | 0 | 0%",
    ]


def test_written_report_starts_with_header(spark, scratch):
    result = spark.createDataFrame(
        [(f"{i:010d}", [12.0], 0, 0, 0) for i in range(50)],
        "line_number string, gigabytes array<double>, dropped int, underneath int, percentage int",
    ).repartition(4)
    paths = reports.write_reports(result, scratch)
    import glob

    first = sorted(glob.glob(f"{paths['summary']}/part-*"))[0]
    assert open(first).readline().rstrip("\n") == reports.SUMMARY_HEADER
    empty = result.limit(0)
    paths = reports.write_reports(empty, f"{scratch}/empty")
    lines = [r.text for r in reports.read_report(spark, paths["detail"]).collect()]
    assert lines == [reports.DETAIL_HEADER]


def test_series_text_is_shortest_round_trip(spark):
    import random

    rng = random.Random(5)
    values = [round(rng.uniform(0, 60), rng.choice([0, 1, 2, 3])) for _ in range(2000)]
    values += [0.001, 0.0009, 9999999.0, 10000000.0, 123456789.5, -0.0, 1e-9]
    df = spark.createDataFrame([(values,)], "v array<double>")
    text = df.select(F.col("v").cast("string").alias("t")).first().t
    parts = text[1:-1].split(", ")

    import decimal

    def java(v):
        if v == 0:
            return "-0.0" if math.copysign(1, v) < 0 else "0.0"
        a = abs(v)
        if 1e-3 <= a < 1e7:
            s = repr(v)
            return s if "." in s or "e" in s else s + ".0"
        sign, digits, exp = decimal.Decimal(repr(v)).as_tuple()
        ds = "".join(map(str, digits))
        point = len(ds) + exp - 1
        ds = ds.rstrip("0") or "0"
        return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(point)

    assert parts == [java(v) for v in values]


# Bill items derived from the order line table: parts act as phone lines, ship
# months fold into one billing year (July to June), usage is a quarter of the
# quantity and returned items are not data plan items.
DERIVED_ITEMS_SQL = """
SELECT '00000000-0000-4000-8000-' || lpad(CAST(l_orderkey AS STRING), 12, '0') AS general_id,
       substring(monthname(l_shipdate), 1, 3) || ' 15, '
         || CASE WHEN month(l_shipdate) >= 7 THEN '2020' ELSE '2021' END AS rd_bill_cycle_date,
       CAST(l_suppkey AS STRING) AS rd_account_number,
       CAST(2000000000 + l_partkey AS STRING) AS rd_wireless_number,
       'Data' AS rd_item_category,
       CAST(CAST(l_shipdate AS DATE) AS STRING) AS rd_date,
       'Usage' AS rd_item_type,
       CASE WHEN l_returnflag = 'R' THEN 'Messaging' ELSE 'Monthly Data Plan' END AS rd_item_description,
       'Individual' AS rd_share_description,
       'Current' AS rd_usage_period,
       '10' AS rd_allowance,
       CAST(l_quantity / 4 AS STRING) AS rd_used,
       CAST(CAST(l_quantity AS BIGINT) * 268435456 AS DECIMAL(38,9)) AS pd_used_in_bytes,
       CAST(NULL AS INT) AS pd_used
FROM lineitem
"""

# (scale, order) -> (rows, total dropped, total underneath, total percentage), worked out independently
DERIVED_TOTALS = {
    ("sf0.001", "month_index"): (200, 383, 163, 8568),
    ("sf0.001", "chronological"): (200, 391, 168, 8800),
    ("sf0.01", "month_index"): (1994, 3672, 1499, 85069),
    ("sf0.01", "chronological"): (1994, 3689, 1552, 86235),
}


@pytest.mark.parametrize("scale,order", sorted(DERIVED_TOTALS))
def test_totals_over_items_derived_from_order_lines(spark, scale, order):
    spark.read.parquet(str(data_root() / scale / "lineitem.parquet")).createOrReplaceTempView("lineitem")
    usage = spark.sql(DERIVED_ITEMS_SQL)
    result = drops.drop_persistence(cycles.cycle_usage(usage), order=order, series=False)
    totals = result.agg(F.count(F.lit(1)), F.sum("dropped"), F.sum("underneath"), F.sum("percentage")).first()
    assert tuple(totals) == DERIVED_TOTALS[(scale, order)]


def test_single_file_report_is_sorted_after_its_header(spark, scratch):
    import glob

    result = spark.createDataFrame(
        [(f"{i:010d}", [12.0], 0, 0, i % 101) for i in range(60, 0, -1)],
        "line_number string, gigabytes array<double>, dropped int, underneath int, percentage int",
    ).repartition(5)
    paths = reports.write_reports(result, scratch, single_file=True)
    parts = sorted(glob.glob(f"{paths['summary']}/part-*"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == reports.SUMMARY_HEADER
    assert lines[1:] == sorted(lines[1:]) and len(lines) == 61
