"""Stored tables: reruns replace, merges touch only their months, register merges are idempotent."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from compare import rows
from meterlens.operators import lines
from meterlens.plans import fleet, quality, stores
from meterlens.sources.tables import read_table


def test_typed_store_rerun_replaces(spark, sf0001, scratch):
    usage = read_table(spark, sf0001, "usage_items")
    path = f"{scratch}/typed"
    stores.store_typed_usage(spark, usage, path)
    again = stores.store_typed_usage(spark, usage, path)
    assert again.count() == usage.count()
    assert os.path.isdir(f"{path}/cycle_month=__HIVE_DEFAULT_PARTITION__")


def test_sums_too_large_for_a_decimal_are_null(spark, scratch):
    # made-up amounts for the test; those of line 1 add up to more than fits
    items = [("1", "9e28"), ("1", "9e28"), ("2", "x"), ("2", "1.5")]
    usage = spark.createDataFrame(
        [(None, line, "Jan 5, 2022", "Monthly Data Plan", used) for line, used in items],
        "general_id string, rd_wireless_number string, rd_bill_cycle_date string, rd_item_description string, rd_used string",
    )
    merged = stores.merge_usage_batches(spark, [usage, usage.where("rd_wireless_number = '1'").limit(1)], scratch + "/large")
    assert {r.line_number: (r.items, r.gigabytes) for r in merged.collect()} == {"1": (3, None), "2": (2, 1.5)}


def test_register_merge_is_idempotent(spark, sf001, scratch):
    folder = f"{scratch}/register"
    merged = fleet.line_attribute_upsert(spark, sf001, out_dir=folder)
    feed = read_table(spark, sf001, "line_attribute_updates")
    again = lines.merge_line_register(merged, feed)
    assert rows(again.collect()) == rows(merged.collect())


def test_cascade_delete_keeps_exactly_the_other_rows(spark, sf001, scratch):
    counts = {r.table_name: r for r in quality.cascade_delete_imports(spark, sf001, out_dir=scratch).collect()}
    imports = read_table(spark, sf001, "bill_imports")
    deletions = {r.id.lower() for r in read_table(spark, sf001, "import_deletions").collect()}
    existing = {r.id.lower() for r in imports.collect() if r.id is not None}
    gone = deletions & existing
    kept = [r for r in imports.collect() if r.id is None or r.id.lower() not in gone]
    assert rows(spark.read.parquet(f"{scratch}/bill_imports").collect()) == rows(kept)
    usage = read_table(spark, sf001, "usage_items").collect()
    kept_usage = [r for r in usage if r.general_id is None or r.general_id.lower() not in gone]
    assert rows(spark.read.parquet(f"{scratch}/usage_items").collect()) == rows(kept_usage)
    assert counts["usage_items"].rows_after == len(kept_usage)
    assert counts["bill_imports"].rows_deleted == len(imports.collect()) - len(kept)


def test_integrity_report_keeps_violations(spark, sf0001, scratch):
    report = {r.check: r.violations for r in quality.integrity_report(spark, sf0001, out_dir=scratch).collect()}
    assert len(report) == 9
    listed = spark.read.parquet(f"{scratch}/violations/orphan_items")
    assert listed.agg(F.sum("items")).first()[0] == report["orphan_items"]


def test_csv_table_round_trip(spark, sf0001, scratch):
    from meterlens.sources.tables import read_csv_table

    usage = read_table(spark, sf0001, "usage_items").where(F.col("rd_used") != "")
    writer = usage.write.option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    )
    writer.option("header", True).csv(f"{scratch}/with_header")
    writer.option("header", False).csv(f"{scratch}/no_header")
    with_header = read_csv_table(spark, f"{scratch}/with_header", "usage_items")
    no_header = read_csv_table(spark, f"{scratch}/no_header", "usage_items", header=False)

    def blank_to_null(df):
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])

    want = rows(blank_to_null(usage).collect())
    assert rows(with_header.collect()) == want
    assert rows(no_header.collect()) == want
    inferred = read_csv_table(spark, f"{scratch}/with_header", "usage_items", infer_schema=True)
    assert dict(inferred.dtypes)["rd_wireless_number"] != "string"


def test_components_of_a_long_chain(spark):
    from meterlens.operators.lines import account_components

    # made-up bill items for the test: account i shares line i with account i+1, a chain of 40 accounts
    rows_in = []
    for i in range(40):
        rows_in.append((f"A{i:03d}", f"L{i:03d}"))
        rows_in.append((f"A{i + 1:03d}", f"L{i:03d}"))
    rows_in.append(("B000", "M000"))
    usage = spark.createDataFrame(rows_in, "rd_account_number string, rd_wireless_number string")
    got = {r.account_number: (r.component, r.component_size) for r in account_components(usage).collect()}
    assert got["B000"] == ("B000", 1)
    assert {got[f"A{i:03d}"] for i in range(41)} == {("A000", 41)}


def test_register_merge_does_not_depend_on_batching(spark, sf001):
    base = read_table(spark, sf001, "line_attributes")
    feed = read_table(spark, sf001, "line_attribute_updates")
    whole = lines.merge_line_register(base, feed)
    state = lines.register_state(base, feed.limit(0))
    for part in (2, 0, 1):
        batch = feed.where(F.pmod(F.xxhash64("wireless_number", "updated_at", "op"), F.lit(3)) == part)
        state = lines.register_state(state, batch)
    live = state.where(~F.col("deleted")).drop("deleted")
    assert rows(live.collect()) == rows(whole.collect())


def test_register_history_and_merge_by_hand(spark):
    import datetime as dt

    # made-up register rows and change feed for the test
    def t(text):
        return dt.datetime.fromisoformat(text)

    base = spark.createDataFrame(
        [("N1", t("2021-01-01 00:00:00"), "A"), ("N2", t("2021-02-01 00:00:00"), "X"), ("N4", t("2021-03-01 00:00:00"), "Old")],
        "wireless_number string, created_at timestamp_ntz, model string",
    )
    feed_rows = [
        ("N1", "B", t("2021-01-01 00:00:00"), t("2021-06-01 00:00:00"), "upsert"),
        ("N1", "B", t("2021-01-01 00:00:00"), t("2021-06-01 00:00:00"), "upsert"),
        ("N1", None, t("2021-01-01 00:00:00"), t("2021-09-01 00:00:00"), "delete"),
        ("N1", "C", t("2021-03-01 00:00:00"), t("2021-12-01 00:00:00"), "upsert"),
        ("N2", "Y", t("2021-02-01 00:00:00"), t("2021-05-01 00:00:00"), "upsert"),
        ("N2", None, t("2021-02-01 00:00:00"), t("2021-05-01 00:00:00"), "delete"),
        ("N3", "Z", t("2022-01-01 00:00:00"), t("2022-01-02 00:00:00"), "upsert"),
        ("N4", "New", t("2021-03-01 00:00:00"), t("2021-03-01 00:00:00"), "upsert"),
    ]
    feed = spark.createDataFrame(
        feed_rows, "wireless_number string, model string, created_at timestamp_ntz, updated_at timestamp_ntz, op string"
    )
    history = sorted(
        (r.wireless_number, r.valid_from, r.valid_to, r.model, r.is_current)
        for r in lines.line_model_history(base, feed).collect()
    )
    assert history == [
        ("N1", t("2021-01-01 00:00:00"), t("2021-06-01 00:00:00"), "A", False),
        ("N1", t("2021-06-01 00:00:00"), t("2021-09-01 00:00:00"), "B", False),
        ("N1", t("2021-12-01 00:00:00"), None, "C", True),
        ("N2", t("2021-02-01 00:00:00"), t("2021-05-01 00:00:00"), "X", False),
        ("N3", t("2022-01-02 00:00:00"), None, "Z", True),
        ("N4", t("2021-03-01 00:00:00"), None, "New", True),  # an update at the register row's very time replaces it
    ]
    merged = sorted(tuple(r) for r in lines.merge_line_register(base, feed).collect())
    assert merged == [
        ("N1", t("2021-03-01 00:00:00"), "C", t("2021-12-01 00:00:00")),
        ("N3", t("2022-01-01 00:00:00"), "Z", t("2022-01-02 00:00:00")),
        ("N4", t("2021-03-01 00:00:00"), "New", t("2021-03-01 00:00:00")),
    ]


def test_typed_store_with_few_files_per_month(spark, sf0001, scratch):
    usage = read_table(spark, sf0001, "usage_items")
    path = f"{scratch}/typed_compact"
    stored = stores.store_typed_usage(spark, usage, path, files_per_month=2)
    assert rows(stored.collect()) == rows(stores.store_typed_usage(spark, usage, f"{scratch}/typed_plain").collect())
    for month_dir in glob.glob(f"{path}/cycle_month=*"):
        assert len(glob.glob(f"{month_dir}/*.parquet")) <= 2
