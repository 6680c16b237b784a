"""Hand-worked cases of the jobs that compare results over repairs, report months, bills and devices. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import rows
from meterlens.operators import cycles, drops, lines
from meterlens.operators.cycles import cycle_usage
from meterlens.plans import analysis
from test_usage_jobs import items, monthly


def test_results_changed_added_and_removed(spark):
    schema = "line_number string, gigabytes array<double>, dropped int, underneath int, percentage int"
    before = spark.createDataFrame([("a", [1.0], 2, 1, 50), ("b", [], 1, 1, 100), (None, [], 1, 0, 0), ("c", [], 3, 1, 33)], schema)
    after = spark.createDataFrame([("a", [2.0], 2, 1, 50), ("d", [], 0, 0, 0), (None, [], 1, 1, 100), ("c", [], 3, 1, 33)], schema)
    assert rows(drops.changed_results(before, after).collect()) == rows([
        ("b", "removed", 1, None, 1, None, 100, None), ("d", "added", None, 0, None, 0, None, 0), (None, "changed", 1, 1, 0, 1, 0, 100),
    ])
    assert drops.changed_results(before, before).count() == 0


def test_other_items_around_drops(spark):
    other = lambda month, name, used, line="a": {
        "rd_wireless_number": line, "rd_bill_cycle_date": f"{month} 5, 2022", "rd_item_description": name, "rd_used": used,
    }
    usage = items(spark, [
        *monthly("a", [12, 3, 4, 12, 3, 12]),  # a sustained drop in February, another one in May
        other("Jan", "Roaming", "2"), other("Jan", "Roaming", "0.5"), other("Feb", "Roaming", "N/A"), other("Mar", "Roaming", "9"),
        other("Apr", "Phone", "1"), other("May", "Roaming", "4"), other("Jan", "Phone", "7", "b"),
    ])
    assert rows(drops.bill_changes(cycle_usage(usage), usage).collect()) == rows([
        ("Roaming", True, 1, 1, 1, 2.5, 0.0), ("Roaming", False, 1, 0, 1, 0.0, 4.0), ("Phone", False, 1, 1, 0, 1.0, 0.0),
    ])


def test_usage_known_at_the_end_of_each_month(spark):
    usage = items(spark, [
        {"general_id": "A", "rd_used": "3"}, {"general_id": "a", "rd_used": "4"}, {"general_id": "late", "rd_used": "5"},
        {"general_id": "never", "rd_used": "6"}, {"general_id": "undated", "rd_used": "7"}, {"general_id": None, "rd_used": "8"},
    ])
    at = lambda month, day: dt.datetime(2022, month, day)
    imports = spark.createDataFrame(
        [("a", at(2, 1)), ("A", at(1, 31)), ("late", at(4, 1)), ("undated", None), ("x", at(3, 9))], "id string, target_timestamp timestamp_ntz"
    )
    months = [dt.date(2022, m, 1) for m in (1, 3, 4)]
    found = cycles.cycles_by_report_month(usage, imports, months).select("report_month", "items", "gigabytes")
    assert rows(found.collect()) == rows([(months[0], 2, 7.0), (months[1], 2, 7.0), (months[2], 3, 12.0)])
    assert cycles.cycles_by_report_month(usage, imports.limit(0), []).count() == 0


def test_last_monthly_report_holds_all_known_items(spark, sf0001, scratch):
    reports = analysis.monthly_report_backfill(spark, sf0001, out_dir=scratch)
    count = reports.count()
    imports = spark.read.parquet(f"{sf0001}/bill_imports.parquet").where("target_timestamp IS NOT NULL").select(F.lower("id").alias("id"))
    usage = spark.read.parquet(f"{sf0001}/usage_items.parquet")
    known = usage.join(imports.distinct(), F.lower("general_id") == F.col("id"), "left_semi")
    last = reports.where(F.col("report_month") == reports.agg(F.max("report_month")).first()[0]).drop("report_month")
    assert rows(last.collect()) == rows(drops.drop_persistence(cycle_usage(known), series=False).collect())
    assert analysis.monthly_report_backfill(spark, sf0001, out_dir=scratch).count() == count  # a rerun repeats no month


def test_changes_of_device(spark):
    at = lambda month, day=1: dt.datetime(2022, month, day)
    register = spark.createDataFrame([("1", at(1), "Old"), ("2", at(1), "Old"), ("3", at(1), None)], "wireless_number string, created_at timestamp_ntz, model string")
    feed = spark.createDataFrame([
        ("1", " OLD\u00a0", at(1), at(2), "upsert"), ("1", "New", at(1), at(3, 5), "upsert"),  # the first is no change of device
        ("2", None, at(1), at(2), "delete"), ("2", "New", at(1), at(3), "upsert"),  # not registered in between
        ("3", "New", at(1), at(2), "upsert"),  # what was there before is not known
    ], "wireless_number string, model string, created_at timestamp_ntz, updated_at timestamp_ntz, op string")
    usage = items(spark, [i for line in "123" for i in monthly(line, [12, 6, 4, 5, "N/A"])])
    found = lines.device_changes(lines.line_model_history(register, feed), cycle_usage(usage))
    assert rows(found.collect()) == [("1", at(3, 5), " OLD\u00a0", "New", 2, 9.0, 2, 4.5)]
