-- persistence totals at 5, 10, 15 and 20 GB
WITH @cycles@, thresholds AS (SELECT unnest([5, 10, 15, 20]) AS threshold),
states AS (
  SELECT t.threshold, c.*,
         CASE WHEN c.gigabytes IS NULL OR isnan(c.gigabytes) THEN 0
              WHEN c.gigabytes > t.threshold THEN 1 WHEN c.gigabytes < t.threshold THEN -1 ELSE 0 END AS state
  FROM cycles c, thresholds t
), neighbours AS (
  SELECT *, lag(state) OVER w AS prev_state, lead(state) OVER w AS next_state
  FROM states
  WINDOW w AS (PARTITION BY threshold, line_number
               ORDER BY month_index ASC NULLS FIRST, cycle_date ASC NULLS FIRST, cycle ASC)
), persistence AS (
  SELECT threshold, line_number,
         count(*) FILTER (WHERE prev_state = 1 AND state = -1 AND next_state IS NOT NULL) AS dropped,
         count(*) FILTER (WHERE prev_state = 1 AND state = -1 AND next_state = -1) AS underneath
  FROM neighbours GROUP BY threshold, line_number HAVING count(*) FILTER (WHERE state = 1) >= 2
), scored AS (
  SELECT *, CASE WHEN dropped > 0 THEN underneath * 100 // dropped ELSE 0 END AS percentage
  FROM persistence
)
SELECT CAST(t.threshold AS INT) AS threshold, CAST(count(s.threshold) AS BIGINT) AS lines,
       CAST(coalesce(sum(s.dropped), 0) AS BIGINT) AS dropped,
       CAST(coalesce(sum(s.underneath), 0) AS BIGINT) AS underneath,
       CASE WHEN sum(s.dropped) > 0 THEN CAST(sum(s.underneath) AS DOUBLE) / sum(s.dropped) END AS rate,
       avg(s.percentage) AS mean_percentage
FROM thresholds t LEFT JOIN scored s ON s.threshold = t.threshold
GROUP BY t.threshold
