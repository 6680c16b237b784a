-- drop persistence over dated cycles in calendar order
WITH @cycles@, dated AS (SELECT * FROM cycles WHERE cycle_date IS NOT NULL),
states AS (
  SELECT *, CASE WHEN gigabytes IS NULL OR isnan(gigabytes) THEN 0
                 WHEN gigabytes > 10 THEN 1 WHEN gigabytes < 10 THEN -1 ELSE 0 END AS state
  FROM dated
), neighbours AS (
  SELECT *, lag(state) OVER w AS prev_state, lead(state) OVER w AS next_state,
         row_number() OVER w AS position
  FROM states WINDOW w AS (PARTITION BY line_number ORDER BY cycle_date, cycle)
), persistence AS (
  SELECT line_number, list(gigabytes ORDER BY position) AS gigabytes,
         CAST(count(*) FILTER (WHERE prev_state = 1 AND state = -1 AND next_state IS NOT NULL) AS INT) AS dropped,
         CAST(count(*) FILTER (WHERE prev_state = 1 AND state = -1 AND next_state = -1) AS INT) AS underneath
  FROM neighbours GROUP BY line_number HAVING count(*) FILTER (WHERE state = 1) >= 2
)
SELECT line_number, gigabytes, dropped, underneath,
       CAST(CASE WHEN dropped > 0 THEN underneath * 100 // dropped ELSE 0 END AS INT) AS percentage
FROM persistence
