-- the 100 lines with the most plan usage
WITH @plan@, totals AS (
  SELECT line_number, CAST(sum(amount) AS DOUBLE) AS gigabytes, CAST(count(DISTINCT cycle) AS BIGINT) AS cycles
  FROM plan WHERE line_number IS NOT NULL GROUP BY line_number HAVING sum(amount) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY gigabytes DESC, line_number) AS INT) AS rank, line_number, gigabytes, cycles
FROM totals ORDER BY gigabytes DESC, line_number LIMIT 100
