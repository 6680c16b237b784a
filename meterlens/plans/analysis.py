"""The drop persistence analysis and its parts, as jobs over a tables folder.

The headline question: for each phone line that used more than 10 GB in at
least two billing cycles, when its usage fell below 10 GB, how often was it
still below 10 GB in the next cycle? The parts (plan items, month numbers,
cycle usage, series, heavy lines, drop events) are exposed as their own jobs
so each step can be inspected and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import cycles as cyc
from meterlens.operators import drops
from meterlens.operators.repair import repair_usage
from meterlens.plans import reports
from meterlens.sources.tables import read_table
from meterlens.workspace import run_folder

HOTSPOT_ITEM = "Hotspot Add-on"
SWEEP_THRESHOLDS = (5, 10, 15, 20)


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "usage_items")


def _cycles(spark: SparkSession, tables_dir: str, item: str = cyc.PLAN_ITEM) -> DataFrame:
    return cyc.cycle_usage(_usage(spark, tables_dir), item)


def plan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data plan items with the line number as text and usage as an exact number."""
    return cyc.plan_items(_usage(spark, tables_dir)).select(
        "general_id", "line_number", "cycle", "amount"
    )


def month_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month label and number of each distinct cycle text."""
    return cyc.month_index_table(_usage(spark, tables_dir))


def cycle_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data plan usage per line and cycle text."""
    return _cycles(spark, tables_dir)


def cycle_usage_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis' own SQL over a registered view of the usage items."""
    return cyc.cycle_usage_sql(spark, _usage(spark, tables_dir), view="usage_items")


def usage_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's ordered cycle sums, the input of the persistence score."""
    return drops.usage_series(_cycles(spark, tables_dir))


def heavy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines above 10 GB in at least two cycles."""
    return drops.heavy_lines(_cycles(spark, tables_dir))


def drop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per counted drop of a qualifying line."""
    return drops.drop_events(_cycles(spark, tables_dir))


def sustained_drop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per drop that stayed low in the next cycle."""
    return drops.sustained_drop_events(_cycles(spark, tables_dir))


def drop_persistence(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The persistence result per qualifying line (lazy, nothing written)."""
    item = options.pop("item", cyc.PLAN_ITEM)
    return drops.drop_persistence(_cycles(spark, tables_dir, item), **options)


def drop_persistence_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    save: bool = True,
    single_file: bool = False,
) -> DataFrame:
    """The whole analysis: score every line, store the result, write both reports.

    The result is written once as Parquet and both reports are rendered
    from the stored copy, so the scan and shuffles run a single time. Reports
    are written only when ``save`` is on. Returns the stored result.
    """
    folder = out_dir or run_folder(spark, "drop_persistence")
    result = drop_persistence(spark, tables_dir)
    result.write.mode("overwrite").parquet(f"{folder}/result")
    stored = spark.read.parquet(f"{folder}/result")
    reports.write_reports(stored, folder, save=save, single_file=single_file)
    return stored


def summary_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary report of the job, read back as text lines."""
    folder = run_folder(spark, "drop_persistence")
    drop_persistence_job(spark, tables_dir, out_dir=folder)
    return reports.read_report(spark, f"{folder}/summary")


def detail_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail report of the job, read back as text lines."""
    folder = run_folder(spark, "drop_persistence")
    drop_persistence_job(spark, tables_dir, out_dir=folder)
    return reports.read_report(spark, f"{folder}/detail")


def drop_persistence_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop persistence over each line's dated cycles in calendar order."""
    return drop_persistence(spark, tables_dir, order=drops.CALENDAR_ORDER)


def drop_persistence_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis on hotspot usage, threshold 5 GB, three high cycles required."""
    return drop_persistence(
        spark, tables_dir, item=HOTSPOT_ITEM, threshold=5, min_high_cycles=3
    )


def lines_by_drop_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 qualifying lines with the most drops, ranked."""
    result = drop_persistence(spark, tables_dir, series=False)
    return drops.rank_lines(result, "dropped", 100).select(
        "rank", "line_number", "dropped", "underneath", "percentage"
    )


def fleet_persistence_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all counted drops that stayed below 10 GB the next cycle."""
    result = drop_persistence(spark, tables_dir, series=False)
    return drops.persistence_totals(result).select(
        "lines", "dropped", "underneath", "rate", "lines_without_drops"
    )


def percentage_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of qualifying lines at each persistence percentage."""
    result = drop_persistence(spark, tables_dir, series=False)
    return result.groupBy("percentage").agg(F.count(F.lit(1)).alias("lines"))


def threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Persistence totals at several thresholds, scored in one pass.

    Each cycle row is repeated once per threshold and the window is
    partitioned by (threshold, line), so cycle usage is computed once and all
    thresholds share one shuffle.
    """
    cycles = _cycles(spark, tables_dir).withColumn(
        "threshold", F.explode(F.array(*[F.lit(t) for t in thresholds]))
    )
    result = drops.drop_persistence(
        cycles, threshold="threshold", keys=("threshold", "line_number"), series=False
    )
    totals = drops.persistence_totals(result, keys=["threshold"])
    every = spark.createDataFrame([(int(t),) for t in thresholds], "threshold int")
    return every.join(totals, "threshold", "left").select(
        "threshold",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("dropped", F.lit(0)).alias("dropped"),
        F.coalesce("underneath", F.lit(0)).alias("underneath"),
        "rate",
        "mean_percentage",
    )


def drop_persistence_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted and sustained drops of qualifying lines per calendar quarter of the drop cycle.

    Drops are those of the job (month order); a drop whose cycle text is not
    a 'Mon d, yyyy' date falls in the null quarter. rate = sustained / drops.
    """
    flagged = drops.qualifying_flags(_cycles(spark, tables_dir))
    per_quarter = (
        flagged.where("is_drop")
        .groupBy(F.trunc("cycle_date", "quarter").alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("dropped"),
            F.count_if("is_sustained").alias("underneath"),
            F.count_distinct(F.struct("line_number")).alias("lines"),  # the null line counts as one
        )
    )
    return per_quarter.select(
        "quarter", "lines", "dropped", "underneath", (F.col("underneath") / F.col("dropped")).alias("rate")
    )


def high_usage_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive cycles above 10 GB per line, calendar order."""
    return drops.high_usage_streaks(_cycles(spark, tables_dir))


def cycle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months with no dated plan cycle inside each line's dated range."""
    return drops.cycle_gaps(_cycles(spark, tables_dir))


def cycle_over_cycle_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage change from each dated cycle to the next, per line."""
    return drops.cycle_over_cycle_change(_cycles(spark, tables_dir))


def drop_duration_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long lines stay below 10 GB once they drop, allowing for spells that had not ended."""
    return drops.spell_survival(drops.low_spells(_cycles(spark, tables_dir)))


def repair_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose persistence result changes once the bill items are repaired."""
    usage = _usage(spark, tables_dir)
    before, after = (drops.drop_persistence(cyc.cycle_usage(items), series=False) for items in (usage, repair_usage(usage)))
    return drops.changed_results(before, after)


def bill_changes_at_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What else changes on the bill when a line drops below 10 GB, apart for drops that last and those that don't."""
    usage = _usage(spark, tables_dir)
    return drops.bill_changes(cyc.cycle_usage(usage), usage)


def monthly_report_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The persistence result as it would have read at the end of each month, from the bills imported by then.

    Months in which nothing was imported have no report. The table is stored
    with one partition a month; a rerun into the same folder replaces the
    months it works out.
    """
    folder = out_dir or run_folder(spark, "monthly_reports")
    imports = read_table(spark, tables_dir, "bill_imports")
    month = F.trunc("imported_at", "month").alias("month")
    months = sorted(r.month for r in cyc.first_imports(imports).select(month).distinct().collect())  # calendar months
    known = cyc.cycles_by_report_month(_usage(spark, tables_dir), imports, months)
    result = drops.drop_persistence(known, keys=("report_month", "line_number"), series=False)
    by_month = result.hint("rebalance", "report_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_month.partitionBy("report_month").parquet(f"{folder}/reports")
    return spark.read.schema(result.schema).parquet(f"{folder}/reports").select(result.columns)
