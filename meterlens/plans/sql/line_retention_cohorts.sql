-- lines by first billed month and how many are billed in each later month
WITH dated AS (
  SELECT rd_wireless_number AS line, (SELECT @cycle_date_of_cycle@ FROM (SELECT rd_bill_cycle_date AS cycle)) AS day FROM usage_items
), months AS (
  SELECT DISTINCT line, CAST(date_trunc('month', day) AS DATE) AS month FROM dated WHERE line IS NOT NULL AND day IS NOT NULL
), firsts AS (
  SELECT line, min(month) AS cohort FROM months GROUP BY line
), cohorts AS (
  SELECT cohort, count(*) AS cohort_lines FROM firsts GROUP BY cohort
), grid AS (
  SELECT cohort, cohort_lines,
         unnest(range(0, datediff('month', cohort, (SELECT max(month) FROM months)) + 1)) AS k
  FROM cohorts
)
SELECT g.cohort AS cohort_month, CAST(k AS INT) AS month_offset, cohort_lines, count(m.line) AS active_lines,
       count(m.line) / cohort_lines AS retention
FROM grid g LEFT JOIN (months m JOIN firsts f ON f.line = m.line) ON f.cohort = g.cohort AND datediff('month', g.cohort, m.month) = k
GROUP BY g.cohort, k, cohort_lines
