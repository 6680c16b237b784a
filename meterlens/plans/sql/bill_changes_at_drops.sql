-- other items on the bills before and at counted drops, in calendar order
WITH @cycles@, states AS (
  SELECT *, CASE WHEN gigabytes > 10 AND NOT isnan(gigabytes) THEN 1 WHEN gigabytes < 10 THEN -1 ELSE 0 END AS state
  FROM cycles WHERE cycle_date IS NOT NULL
), neighbours AS (
  SELECT *, lag(cycle) OVER w AS before, lag(state) OVER w AS prev_state, lead(state) OVER w AS next_state,
         count(*) FILTER (WHERE state = 1) OVER (PARTITION BY line_number) AS high
  FROM states WINDOW w AS (PARTITION BY line_number ORDER BY cycle_date, cycle)
), found AS (
  SELECT line_number, before, cycle AS low, next_state = -1 AS sustained FROM neighbours
  WHERE high >= 2 AND prev_state = 1 AND state = -1 AND next_state IS NOT NULL
), others AS (
  SELECT rd_item_description AS description, sustained, f.line_number, low, rd_bill_cycle_date = low AS after, @amount@ AS amount
  FROM usage_items u JOIN found f ON u.rd_wireless_number IS NOT DISTINCT FROM f.line_number AND rd_bill_cycle_date IN (before, low)
  WHERE rd_item_description IS DISTINCT FROM 'Monthly Data Plan'
)
SELECT description, sustained, (SELECT count(*) FROM found f WHERE f.sustained = o.sustained) AS drops,
       count(DISTINCT {'l': line_number, 'c': low}) FILTER (WHERE NOT after) AS drops_before,
       count(DISTINCT {'l': line_number, 'c': low}) FILTER (WHERE after) AS drops_after,
       coalesce(sum(amount) FILTER (WHERE NOT after), 0)::DOUBLE AS amount_before,
       coalesce(sum(amount) FILTER (WHERE after), 0)::DOUBLE AS amount_after
FROM others o GROUP BY description, sustained
