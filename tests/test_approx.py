"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from meterlens.operators import summaries
from meterlens.operators.cycles import cycle_usage
from meterlens.sources.tables import read_table


def test_distinct_lines_within_five_percent(spark, sf001):
    usage = read_table(spark, sf001, "usage_items")
    approx = {r.cycle: (r.lines, r.items) for r in summaries.approx_distinct_lines_per_cycle(usage).collect()}
    exact = usage.groupBy(F.col("rd_bill_cycle_date").alias("cycle")).agg(
        F.count_distinct("rd_wireless_number").alias("lines"), F.count(F.lit(1)).alias("items")
    )
    for r in exact.collect():
        lines, items = approx[r.cycle]
        assert items == r["items"]
        assert abs(lines - r.lines) <= 0.05 * r.lines


def test_quantile_ranks_within_one_percent(spark, sf001):
    cycles = cycle_usage(read_table(spark, sf001, "usage_items"))
    got = {r.month_index: r for r in summaries.approx_usage_quantiles(cycles).collect()}
    values = {}
    for r in cycles.where("month_index IS NOT NULL AND gigabytes IS NOT NULL").collect():
        values.setdefault(r.month_index, []).append(r.gigabytes)
    for month, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[month]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark):
    # made-up line counts for the test: shares of 30%, 2%, 1.2%, 1% exactly, 0.95%, 0.85% and 0.5%, the rest spread thin
    sizes = {"HOT": 30000, "A": 2000, "B": 1200, "C": 1000, "D": 950, "E": 850, "F": 500}
    rest = 100000 - sum(sizes.values())
    df = spark.range(100000).select(F.col("id"))
    bounds, start = [], 0
    for name, n in sizes.items():
        bounds.append((name, start, start + n))
        start += n
    line = F.concat(F.lit("L"), (F.col("id") % 5000).cast("string"))
    for name, lo, hi in reversed(bounds):
        line = F.when((F.col("id") >= lo) & (F.col("id") < hi), F.lit(name)).otherwise(line)
    usage = df.select(line.alias("rd_wireless_number")).repartition(7)
    got = {r.line_number: (r["items"], r.share) for r in summaries.approx_top_lines(usage).collect()}
    assert {"HOT", "A", "B", "C"} <= set(got)
    assert not ({"E", "F"} & set(got))
    for name, (items, share) in got.items():
        assert abs(items - sizes[name]) <= 0.001 * 100000
        assert abs(share - items / 100000) < 1e-12
    assert rest > 0
