-- hotspot usage, threshold 5, three high cycles
WITH items AS (
  SELECT rd_wireless_number AS line_number, rd_bill_cycle_date AS cycle, @amount@ AS amount
  FROM usage_items WHERE rd_item_description = 'Hotspot Add-on'
), cycles AS (
  SELECT line_number, cycle, @month_index_of_cycle@ AS month_index,
         @cycle_date_of_cycle@ AS cycle_date, CAST(sum(amount) AS DOUBLE) AS gigabytes
  FROM items GROUP BY line_number, cycle
), states AS (
  SELECT *, CASE WHEN gigabytes IS NULL OR isnan(gigabytes) THEN 0
                 WHEN gigabytes > 5 THEN 1 WHEN gigabytes < 5 THEN -1 ELSE 0 END AS state
  FROM cycles
), neighbours AS (
  SELECT *, lag(state) OVER w AS prev_state, lead(state) OVER w AS next_state,
         row_number() OVER w AS position
  FROM states
  WINDOW w AS (PARTITION BY line_number
               ORDER BY month_index ASC NULLS FIRST, cycle_date ASC NULLS FIRST, cycle ASC)
), persistence AS (
  SELECT line_number, list(gigabytes ORDER BY position) AS gigabytes,
         CAST(count(*) FILTER (WHERE prev_state = 1 AND state = -1 AND next_state IS NOT NULL) AS INT) AS dropped,
         CAST(count(*) FILTER (WHERE prev_state = 1 AND state = -1 AND next_state = -1) AS INT) AS underneath
  FROM neighbours GROUP BY line_number HAVING count(*) FILTER (WHERE state = 1) >= 3
)
SELECT line_number, gigabytes, dropped, underneath,
       CAST(CASE WHEN dropped > 0 THEN underneath * 100 // dropped ELSE 0 END AS INT) AS percentage
FROM persistence
