"""Hand-worked cases and laws of the spell, cohort, allowance and repair jobs. All bill items are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import rows
from meterlens.operators import allowances, drops, lines, repair
from meterlens.operators.cycles import PLAN_ITEM, cycle_usage
from meterlens.plans import analysis, fleet, quality
from meterlens.sources.tables import read_table
from meterlens.tables import USAGE_ITEMS


def items(spark, rows_in: list[dict]):
    """Usage items with the given columns; the others hold usual values."""
    usual = dict.fromkeys(USAGE_ITEMS.fieldNames()) | {
        "general_id": "b", "rd_bill_cycle_date": "Jan 5, 2022", "rd_account_number": "A", "rd_wireless_number": "1",
        "rd_item_description": PLAN_ITEM, "rd_share_description": "", "rd_allowance": "10 GB", "rd_used": "1", "rd_date": "2022-01-05",
    }
    return spark.createDataFrame([tuple((usual | r).values()) for r in rows_in], USAGE_ITEMS)


def monthly(line: str, amounts: list) -> list[dict]:
    """One plan item a month from January 2022 on."""
    day = lambda m: dt.date(2022 + m // 12, m % 12 + 1, 5).strftime("%b 5, %Y")
    return [{"rd_wireless_number": line, "rd_bill_cycle_date": day(m), "rd_used": str(g)} for m, g in enumerate(amounts)]


def test_spells_and_survival(spark):
    usage = items(spark, [
        *monthly("a", [12, 3, 4, 5, 12, 3]),  # three low cycles, then high again; one that goes on
        *monthly("b", [12, 12, 9, 10]),  # exactly 10 ends a spell
        *monthly("c", [3, 12, 12, 2, "N/A", 2]),  # so does an unreadable cycle; low cycles after it or at the start are no spell
        *monthly("d", [12, 3, 3, 3, 3]),  # only one high cycle
    ])
    spells = drops.low_spells(cycle_usage(usage))
    assert rows(spells.collect()) == rows([("a", 3, True), ("a", 1, False), ("b", 1, True), ("c", 1, True)])
    found = rows(drops.spell_survival(spells).collect())
    assert found == rows([(1, 4, 2, 1, 0.5), (2, 1, 0, 0, 0.5), (3, 1, 1, 0, 0.0)])
    assert drops.spell_survival(spells.limit(0)).count() == 0


def test_survival_agrees_with_drop_totals(spark, sf001):
    curve = {r.cycles_below: r for r in analysis.drop_duration_survival(spark, sf001).collect()}
    totals = analysis.drop_persistence_chronological(spark, sf001).agg(F.sum("dropped"), F.sum("underneath")).first()
    assert (curve[1].at_risk - curve[1].censored, curve[2].at_risk) == tuple(totals)


def test_retention_of_lines_that_pause(spark):
    usage = items(spark, [
        *monthly("1", [1, 1]), *monthly("1", [1]), *monthly("2", [1, 1, 1, 1])[::3], *monthly("3", [1, 1])[1:],
        {"rd_wireless_number": None}, {"rd_wireless_number": "4", "rd_bill_cycle_date": "2022-01-05"},
    ])
    january, february = dt.date(2022, 1, 1), dt.date(2022, 2, 1)
    assert rows(lines.retention_cohorts(usage).collect()) == rows([
        (january, 0, 2, 2, 1.0), (january, 1, 2, 1, 0.5), (january, 2, 2, 0, 0.0), (january, 3, 2, 1, 0.5),
        (february, 0, 1, 1, 1.0), (february, 1, 1, 0, 0.0), (february, 2, 1, 0, 0.0),
    ])


def test_retention_covers_all_lines(spark, sf001):
    start = fleet.line_retention_cohorts(spark, sf001).where("month_offset = 0")
    usage = read_table(spark, sf001, "usage_items").withColumn("day", F.try_to_date("rd_bill_cycle_date", "MMM d, yyyy"))
    dated = usage.where("day IS NOT NULL AND rd_bill_cycle_date RLIKE '^[A-Z][a-z]{2} [1-9]'").select(F.count_distinct("rd_wireless_number"))
    assert start.agg(F.sum("cohort_lines")).first() == dated.first()
    assert start.where("retention <> 1").count() == 0


def test_pooled_allowances(spark):
    pool = lambda line, allowance, used, account="A", share="": {
        "rd_wireless_number": line, "rd_allowance": allowance, "rd_used": used, "rd_account_number": account, "rd_share_description": share,
    }
    usage = items(spark, [
        pool("1", "10 GB", "4", share="Pooled 3 lines"), pool("1", "10 GB", "4"), pool("1", "5 GB", "-"),  # one allowance for the line
        pool("2", " 2.5 GB ", "1.5"), pool("3", "Unlimited", "20"), pool(None, "", "0.5"),
        pool("1", "10 GB", "4", "B", "pooled"),  # another spelling isn't pooled
        pool("1", "Unlimited", "4", "C", "Pooled"), pool("1", "0 GB", "-", "D", "Pooled"),
    ])
    cycle = "Jan 5, 2022"
    assert rows(allowances.pooled_allowance_use(usage).collect()) == rows([
        ("A", cycle, 4, 30.0, 12.5, 2, 2.4), ("C", cycle, 1, 4.0, None, 1, None), ("D", cycle, 1, None, 0.0, 0, None),
    ])


def test_plan_sizes(spark):
    usage = items(spark, [*monthly("1", [4, 10, 10.5, "-"]), *monthly("2", [0]), {"rd_allowance": "5.0 GB", "rd_used": "x", "rd_wireless_number": None}])
    assert rows(allowances.plan_size_what_if(usage).collect()) == rows([
        ("1", 5.0, 3, 2, 10.5, 1.0), ("1", 10.0, 3, 1, 0.5, 6.0), ("2", 5.0, 1, 0, 0.0, 5.0), ("2", 10.0, 1, 0, 0.0, 10.0),
    ])
    assert allowances.plan_size_what_if(usage.limit(0)).count() == 0


def test_plan_size_amounts_balance(spark, sf001):
    found = fleet.plan_size_what_if(spark, sf001)
    totals = cycle_usage(read_table(spark, sf001, "usage_items")).groupBy("line_number").agg(F.sum("gigabytes").alias("total"))
    off = F.col("gigabytes_over") - F.col("gigabytes_unused") - F.col("total") + F.col("cycles") * F.col("plan_gigabytes")
    assert found.count() > 0
    assert found.join(totals, "line_number").where(F.abs(off) > 1e-6).count() == 0


def test_repair_rules(spark):
    cases = {
        "general_id": [("ABC-1", "abc-1"), (None, None)],
        "rd_item_description": [("monthly  DATA plan ", PLAN_ITEM), ("Monthly Data Plan - Shared", "Monthly Data Plan - Shared")],
        "rd_bill_cycle_date": [
            ("mar 05, 2022", "Mar 5, 2022"), (" March 5, 2022", "Mar 5, 2022"), ("5 MAR 2022", "Mar 5, 2022"), ("2022-03-05 ", "Mar 5, 2022"),
            ("may 1, 2022", "May 1, 2022"), ("Feb 30, 2022", "Feb 30, 2022"), ("2022-13-01", "2022-13-01"), ("Marc 5, 2022", "Marc 5, 2022"),
            ("5 March 2022", "5 March 2022"), ("soon", "soon"), ("Mar 0, 2022", "Mar 0, 2022"),
        ],
        "rd_date": [("03/05/2022", "2022-03-05"), ("13/05/2022", "13/05/2022"), ("3/5/2022", "3/5/2022"), ("2022-03-05", "2022-03-05")],
        "rd_used": [
            (" 3.5 ", "3.5"), ("12.5GB", "12.5"), ("-1 GB ", "-1"), ("1,024.5", "1024.5"), ("+1,000,000e2", "+1000000e2"), ("10,24", "10,24"),
            ("1024,000", "1024,000"), ("NaN", "NaN"), ("", ""), ("GB", "GB"), ("5 MB", "5 MB"), (".5", ".5"),
        ],
    }
    for column, pairs in cases.items():
        found = spark.createDataFrame([(old,) for old, _ in pairs], "old string").select("old", repair.RULES[column](F.col("old"))).collect()
        assert [tuple(r) for r in found] == pairs


def test_repair_job(spark, odd, scratch):
    repaired = quality.usage_repair_job(spark, odd, out_dir=scratch)
    usage = read_table(spark, odd, "usage_items")
    assert repaired.count() == usage.distinct().count() < usage.count()
    assert rows(repair.repair_usage(repaired).collect()) == rows(repaired.distinct().collect())
    log = spark.read.parquet(f"{scratch}/repairs")
    assert log.where("column_name = 'rd_date'").count() == usage.distinct().where("rd_date LIKE '__/__/____'").count() > 0
    assert log.where("old_value = new_value OR new_value IS NULL").count() == 0
    unreadable = {r.rd_used for r in spark.read.parquet(f"{scratch}/unreadable").collect()}
    assert {"--", "N/A", "NaN"} <= unreadable and not unreadable & {"1,024.5", "12.5GB", " 3.5 "}
