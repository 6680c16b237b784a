"""Physical plan checks and invariants that must hold for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterlens.operators import cycles, drops
from meterlens.plans import analysis


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_plan_has_two_exchanges_and_no_python(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(analysis.drop_persistence(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 2
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("Window") == 1
    assert "PushedFilters: [IsNotNull(rd_item_description), EqualTo(rd_item_description,Monthly Data Plan)]" in text
    assert "ReadSchema: struct<rd_bill_cycle_date:string,rd_wireless_number:string,rd_item_description:string,rd_used:str" in text
    assert "rd_account_number" not in text and "general_id" not in text


def test_scan_prunes_columns_for_counts(spark, sf001):
    text = plan_text(analysis.percentage_histogram(spark, sf001))
    assert "collect_list" not in text
    assert "rd_account_number" not in text


amounts = st.lists(
    st.tuples(st.integers(0, 5), st.integers(1, 6), st.integers(-4, 120)),
    min_size=1,
    max_size=40,
)


def usage_rows(items):
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun"]
    return [
        (None, f"{months[m - 1]} 3, 2022", "1", f"L{line}", "Data", "", "Usage", "Monthly Data Plan", "", "", "",
         f"{tenths / 4}", None, None)
        for line, m, tenths in items
    ]


SCHEMA = (
    "general_id string, rd_bill_cycle_date string, rd_account_number string, rd_wireless_number string, "
    "rd_item_category string, rd_date string, rd_item_type string, rd_item_description string, "
    "rd_share_description string, rd_usage_period string, rd_allowance string, rd_used string, "
    "pd_used_in_bytes decimal(38,9), pd_used int"
)


def result_of(spark, rows, partitions):
    usage = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return sorted(tuple(r) for r in drops.drop_persistence(cycles.cycle_usage(usage)).collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=amounts, partitions=st.integers(1, 5))
def test_order_partitions_and_splitting_do_not_matter(spark, items, partitions):
    rows = usage_rows(items)
    base = result_of(spark, rows, 1)
    assert result_of(spark, list(reversed(rows)), partitions) == base
    split = []
    for row in rows:
        half = float(row[11]) / 2
        split += [row[:11] + (str(half),) + row[12:], row[:11] + (str(float(row[11]) - half),) + row[12:]]
    assert result_of(spark, split, partitions) == base
    for _, _, dropped, underneath, pct in base:
        assert 0 <= underneath <= dropped
        assert 0 <= pct <= 100


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=amounts)
def test_orders_agree_within_one_year(spark, items):
    usage = spark.createDataFrame(usage_rows(items), SCHEMA)
    c = cycles.cycle_usage(usage)
    by_month = sorted(tuple(r) for r in drops.drop_persistence(c).collect())
    by_date = sorted(tuple(r) for r in drops.drop_persistence(c, order=drops.CALENDAR_ORDER).collect())
    assert by_month == by_date


def test_one_line_with_a_third_of_all_items(spark, scratch):
    # made-up bill items for the test: line HOT carries a third of all rows, spread over twelve cycles
    from compare import assert_same
    from meterlens.plans.oracles import oracle_queries
    from pyspark.sql import functions as F

    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    others = spark.range(60000).select(
        F.concat(F.lit("L"), (F.col("id") % 3000).cast("string")).alias("line"),
        F.element_at(F.array(*[F.lit(m) for m in months]), (F.col("id") % 12 + 1).cast("int")).alias("month"),
        ((F.col("id") * 7919) % 97 / 4).alias("used"),
    )
    hot = spark.range(30000).select(
        F.lit("HOT").alias("line"),
        F.element_at(F.array(*[F.lit(m) for m in months]), (F.col("id") % 12 + 1).cast("int")).alias("month"),
        F.when(F.col("id") % 12 < 6, 0.01).otherwise(0.0001 * (F.col("id") % 3)).alias("used"),
    )
    items = others.unionByName(hot).select(
        F.lit(None).cast("string").alias("general_id"),
        F.concat(F.col("month"), F.lit(" 1, 2022")).alias("rd_bill_cycle_date"),
        F.lit("1").alias("rd_account_number"),
        F.col("line").alias("rd_wireless_number"),
        F.lit("Data").alias("rd_item_category"),
        F.lit("").alias("rd_date"),
        F.lit("Usage").alias("rd_item_type"),
        F.lit("Monthly Data Plan").alias("rd_item_description"),
        F.lit("").alias("rd_share_description"),
        F.lit("").alias("rd_usage_period"),
        F.lit("").alias("rd_allowance"),
        F.col("used").cast("string").alias("rd_used"),
        F.lit(None).cast("decimal(38,9)").alias("pd_used_in_bytes"),
        F.lit(None).cast("int").alias("pd_used"),
    )
    items.write.parquet(f"{scratch}/usage_items.parquet")
    assert_same(analysis.drop_persistence(spark, scratch), scratch, oracle_queries()["drop_persistence_job"])


def test_deletion_leaves_items_where_they_are(spark, sf0001):
    from meterlens.operators import integrity
    from meterlens.sources.tables import read_table

    tables = [read_table(spark, sf0001, t) for t in ("bill_imports", "usage_items", "import_deletions")]
    before_scan = plan_text(integrity.cascade_delete(*tables)[1]).split("FileScan")[0]
    assert "BroadcastHashJoin" in before_scan and "Exchange" not in before_scan


def test_lookups_meet_one_row_per_bill_or_line(spark, sf0001):
    from meterlens.operators import integrity, lines
    from meterlens.sources.tables import read_table

    usage, imports, register = (read_table(spark, sf0001, t) for t in ("usage_items", "bill_imports", "line_attributes"))
    for df in (integrity.orphan_items(usage, imports), lines.lines_without_attributes(usage, register)):
        text = df._jdf.queryExecution().optimizedPlan().toString()
        assert text.index("Join LeftOuter") < text.index("Aggregate") and "LeftAnti" not in text


def test_equal_rows_are_grouped_only_once_they_are_together(spark, sf0001):
    from meterlens.operators import integrity
    from meterlens.sources.tables import read_table

    parts = plan_text(integrity.repeated_rows(read_table(spark, sf0001, "usage_items"))).split("Exchange")
    assert len(parts) == 2 and "HashAggregate" not in parts[1]
