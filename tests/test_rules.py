"""Small rules worked out by hand."""

from __future__ import annotations

from meterlens.functions.columns import is_uuid
from meterlens.operators.integrity import used_amount_mismatches
from meterlens.operators.summaries import account_line_rollup
from meterlens.tables import USAGE_ITEMS


def items(spark, **columns):
    rows = [{f.name: None for f in USAGE_ITEMS.fields} | {"rd_item_description": "Monthly Data Plan"} | columns]
    return spark.createDataFrame([tuple(r[f.name] for f in USAGE_ITEMS.fields) for r in rows], USAGE_ITEMS)


def test_uuid_with_a_line_feed_is_none(spark):
    good = "3b6f1c2e-9a47-4d10-8e55-f0ff00000000"
    df = spark.createDataFrame([(good,), (good + "\n",)], "id string")
    assert [r.ok for r in df.select(is_uuid("id").alias("ok")).collect()] == [True, False]


def test_rollup_of_no_items_has_a_total(spark):
    rows = account_line_rollup(items(spark).limit(0)).collect()
    assert [(r.level, r["items"], r.gigabytes) for r in rows] == [("total", 0, None)]


def test_enormous_amount_is_a_mismatch(spark):
    rows = used_amount_mismatches(items(spark, rd_used="1e20", pd_used=5)).collect()
    assert [(r.problem, r.expected_megabytes) for r in rows] == [("megabytes_mismatch", None)]
