"""The two text reports of the drop persistence analysis.

Both are pipe-delimited text with a header line that ends in a space:

* summary: ``line_number | percentage `` then ``<line> | <percentage>%``;
* detail: ``line_number | gigabytes | dropped | kept_underneath | percentage ``
  then ``<line> | [<g1>, <g2>, ...] | <dropped> | <underneath> | <percentage>%``.

A null line number prints as ``null``. Fields are joined with ``" | "`` and
never quoted. Reports are written as a folder of text part files, replacing
earlier output. The header is its own first partition, so it is the first
part file and no sort or shuffle of the report lines is needed; an empty
result still writes the header.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.columns import render_series

SUMMARY_HEADER = "line_number | percentage "
DETAIL_HEADER = "line_number | gigabytes | dropped | kept_underneath | percentage "
SEPARATOR = " | "


def _text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def _percent() -> F.Column:
    return F.concat(_text("percentage"), F.lit("%"))


def summary_lines(result: DataFrame) -> DataFrame:
    """Report lines of the summary, without the header."""
    return result.select(F.concat_ws(SEPARATOR, _text("line_number"), _percent()).alias("text"))


def detail_lines(result: DataFrame) -> DataFrame:
    """Report lines of the detail report, without the header."""
    return result.select(
        F.concat_ws(
            SEPARATOR,
            _text("line_number"),
            F.coalesce(render_series(F.col("gigabytes")), F.lit("null")),
            _text("dropped"),
            _text("underneath"),
            _percent(),
        ).alias("text")
    )


def write_report(lines: DataFrame, header: str, path: str, single_file: bool = False) -> None:
    """Write header and lines as text part files under ``path``, replacing earlier output."""
    spark = lines.sparkSession
    head = spark.createDataFrame([(header,)], "text string").coalesce(1)
    if single_file:
        # one file, header first, lines sorted: one task sorts the whole report
        keyed = head.select(F.lit(0).alias("k"), "text").unionByName(lines.select(F.lit(1).alias("k"), "text"))
        report = keyed.repartition(1).sortWithinPartitions("k", "text").select("text")
    else:
        report = head.unionByName(lines.select("text"))
    report.write.mode("overwrite").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report as one row per text line."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def write_reports(result: DataFrame, folder: str, save: bool = True, single_file: bool = False) -> dict[str, str]:
    """Write the summary and detail reports under ``folder`` when ``save`` is on.

    Returns the report paths (empty when the switch is off).
    """
    if not save:
        return {}
    paths = {"summary": f"{folder}/summary", "detail": f"{folder}/detail"}
    jobs = [
        (summary_lines(result), SUMMARY_HEADER, paths["summary"]),
        (detail_lines(result), DETAIL_HEADER, paths["detail"]),
    ]
    # the two reports are independent jobs over the same stored result
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda job: write_report(*job, single_file=single_file), jobs))
    return paths
