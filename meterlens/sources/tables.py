"""Read the billing tables from a folder of Parquet files.

Each table lives at ``<tables_dir>/<name>.parquet``. The declared schema is
passed to the reader, so no inference pass runs and line numbers stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.tables import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One billing table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Register tables as session views under their own names, for SQL."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def read_csv_table(
    spark: SparkSession,
    path: str | list[str],
    name: str,
    header: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """A billing table from CSV files with Spark's CSV reader.

    By default the declared schema is used, so no inference pass runs and
    line numbers stay text; ``infer_schema=True`` infers types instead (an
    extra pass, and numeric-looking text such as line numbers loses leading
    zeros). Columns are matched by name when there is a header, by position
    otherwise. Spark's reader treats an unquoted empty field and a quoted
    empty one alike (both null); the loads in ``sources.bulk_load`` parse
    lines themselves to keep them apart and to report malformed lines.
    """
    reader = (
        spark.read.option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if infer_schema:
        return reader.option("inferSchema", True).csv(path)
    schema = SCHEMAS[name]
    if header:
        raw = reader.option("enforceSchema", False).csv(path)
        return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return reader.schema(schema).csv(path)
