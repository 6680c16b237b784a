-- longest run of high dated cycles per line
WITH @cycles@, dated AS (
  SELECT *, coalesce(gigabytes > 10, false) AS high FROM cycles WHERE cycle_date IS NOT NULL
), marked AS (
  SELECT *, high AND NOT coalesce(lag(high) OVER w, false) AS start
  FROM dated WINDOW w AS (PARTITION BY line_number ORDER BY cycle_date, cycle)
), numbered AS (
  SELECT *, sum(CAST(start AS INT)) OVER (PARTITION BY line_number ORDER BY cycle_date, cycle
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
), runs AS (
  SELECT line_number, run, count(*) AS length, arg_min(cycle, cycle_date) AS first_cycle,
         min(cycle_date) AS first_date
  FROM numbered WHERE high GROUP BY line_number, run
), lines AS (SELECT DISTINCT line_number FROM dated),
best AS (
  SELECT line_number, max(length) AS longest, count(*) AS streaks,
         arg_min(first_cycle, (-length, first_date)) AS streak_start
  FROM runs GROUP BY line_number
)
SELECT l.line_number, CAST(coalesce(b.longest, 0) AS INT) AS longest_streak,
       CAST(coalesce(b.streaks, 0) AS INT) AS streaks, b.streak_start
FROM lines l LEFT JOIN best b ON l.line_number IS NOT DISTINCT FROM b.line_number
