-- drops of qualifying lines per calendar quarter of the drop cycle
WITH @cycles@, @persistence@
SELECT CAST(date_trunc('quarter', n.cycle_date) AS DATE) AS quarter,
       CAST(count(DISTINCT coalesce('line ' || n.line_number, 'none')) AS BIGINT) AS lines,
       CAST(count(*) AS BIGINT) AS dropped,
       CAST(count(*) FILTER (WHERE n.next_state = -1) AS BIGINT) AS underneath,
       CAST(count(*) FILTER (WHERE n.next_state = -1) AS DOUBLE) / count(*) AS rate
FROM neighbours n
WHERE n.prev_state = 1 AND n.state = -1 AND n.next_state IS NOT NULL
  AND EXISTS (SELECT 1 FROM result r WHERE r.line_number IS NOT DISTINCT FROM n.line_number)
GROUP BY 1
