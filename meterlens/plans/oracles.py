"""DuckDB SQL stating what each job returns, for testing the Spark jobs.

Each ``sql/<job>.sql`` file is an independent statement of a job's result
over the billing tables registered as views under their own names. Shared
definitions (amount parsing, month numbers, strict cycle dates, cycle usage,
drop scoring) are written once below and spliced in where a file names them
as ``@name@``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

FRAGMENTS = {
    # usage text as DECIMAL(38,9), null unless a plain decimal
    "amount": (
        "TRY_CAST(NULLIF(regexp_extract(rd_used, '^\\s*(" + DECIMAL + ")\\s*$', 1), '') "
        "AS DECIMAL(38, 9))"
    ),
    "month_index_of_cycle": (
        "CAST(1 + floor(instr('JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC', "
        "upper(substring(cycle, 1, 3))) / 4) AS BIGINT)"
    ),
    "cycle_date_of_cycle": (
        "CASE WHEN regexp_full_match(cycle, "
        "'(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]?, [0-9]{4}') "
        "THEN CAST(try_strptime(cycle, '%b %d, %Y') AS DATE) END"
    ),
    "uuid_regex": "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'",
}

FRAGMENTS["plan"] = """plan AS (
  SELECT general_id, rd_wireless_number AS line_number, rd_bill_cycle_date AS cycle,
         rd_allowance, @amount@ AS amount
  FROM usage_items
  WHERE rd_item_description = 'Monthly Data Plan'
)"""

FRAGMENTS["cycles"] = """@plan@, cycles AS (
  SELECT line_number, cycle, CAST(count(*) AS BIGINT) AS items,
         @month_index_of_cycle@ AS month_index,
         @cycle_date_of_cycle@ AS cycle_date,
         CAST(sum(amount) AS DOUBLE) AS gigabytes
  FROM plan
  GROUP BY line_number, cycle
)"""

# drop persistence per line in month order over a table named ``cycles``
FRAGMENTS["persistence"] = """states AS (
  SELECT *, CASE WHEN gigabytes IS NULL OR isnan(gigabytes) THEN 0
                 WHEN gigabytes > 10 THEN 1 WHEN gigabytes < 10 THEN -1 ELSE 0 END AS state
  FROM cycles
), neighbours AS (
  SELECT *, lag(state) OVER w AS prev_state, lead(state) OVER w AS next_state,
         CAST(row_number() OVER w - 1 AS INT) AS position,
         lag(gigabytes) OVER w AS previous_gigabytes, lead(cycle) OVER w AS next_cycle
  FROM states
  WINDOW w AS (PARTITION BY line_number
               ORDER BY month_index ASC NULLS FIRST, cycle_date ASC NULLS FIRST, cycle ASC)
), persistence AS (
  SELECT line_number,
         list(gigabytes ORDER BY position) AS gigabytes,
         CAST(count(*) FILTER (WHERE prev_state = 1 AND state = -1 AND next_state IS NOT NULL) AS INT)
           AS dropped,
         CAST(count(*) FILTER (WHERE prev_state = 1 AND state = -1 AND next_state = -1) AS INT)
           AS underneath
  FROM neighbours
  GROUP BY line_number
  HAVING count(*) FILTER (WHERE state = 1) >= 2
), result AS (
  SELECT line_number, gigabytes, dropped, underneath,
         CAST(CASE WHEN dropped > 0 THEN underneath * 100 // dropped ELSE 0 END AS INT) AS percentage
  FROM persistence
)"""


def expand(text: str) -> str:
    """Splice shared fragments, and other statements named ``@query:<job>@``, into a statement."""
    for _ in range(10):
        before = text
        for name, fragment in FRAGMENTS.items():
            text = text.replace(f"@{name}@", fragment)
        for path in SQL_DIR.glob("*.sql"):
            marker = f"@query:{path.stem}@"
            if marker in text:
                text = text.replace(marker, "\n" + path.read_text() + "\n")
        if text == before:
            break
    return text


def oracle_queries() -> dict[str, str]:
    """Every job's DuckDB statement, keyed by job name."""
    return {p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
