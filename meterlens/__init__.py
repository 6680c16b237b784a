"""meterlens: Spark jobs for metered usage billing data.

The package loads wireless billing tables, checks their keys, types and
required columns, totals data usage per phone line and billing cycle, and
measures how often a heavy line that drops below a usage threshold stays below
it in the next cycle. Every step is a DataFrame transformation, so the work is
planned by Catalyst and runs distributed from scan to sink.

Layout:

* ``functions`` - column expressions (amount parsing, month numbers, strict
  cycle dates, UUID checks, report rendering).
* ``sources`` - table readers, the raw CSV line parser and the bulk loader.
* ``operators`` - reusable DataFrame operators (cycle usage, drop scoring,
  integrity checks, line register merges, usage summaries, salted joins,
  forecasting and clustering models).
* ``plans`` - whole jobs over a folder of tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame, with the reports and the
  DuckDB statements (``plans/sql``) that state what many of them return.
* ``tables`` and ``workspace`` - declared schemas and keys; where jobs write.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
