-- months without a dated cycle inside each line's dated range
WITH @cycles@, months AS (
  SELECT DISTINCT line_number, CAST(date_trunc('month', cycle_date) AS DATE) AS month
  FROM cycles WHERE cycle_date IS NOT NULL
), ranges AS (
  SELECT line_number, min(month) AS first, max(month) AS last FROM months GROUP BY line_number
), every AS (
  SELECT line_number, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM ranges
)
SELECT e.line_number, e.month AS missing_month
FROM every e
WHERE NOT EXISTS (SELECT 1 FROM months m
                  WHERE m.line_number IS NOT DISTINCT FROM e.line_number AND m.month = e.month)
