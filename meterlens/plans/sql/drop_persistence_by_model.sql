-- persistence totals per device model
WITH @cycles@, @persistence@, models AS (
  SELECT wireless_number, arg_max(model, (created_at, model IS NOT NULL, model)) AS model
  FROM line_attributes GROUP BY wireless_number
)
SELECT m.model, CAST(count(*) AS BIGINT) AS lines, CAST(sum(r.dropped) AS BIGINT) AS dropped,
       CAST(sum(r.underneath) AS BIGINT) AS underneath,
       CASE WHEN sum(r.dropped) > 0 THEN CAST(sum(r.underneath) AS DOUBLE) / sum(r.dropped) END AS rate
FROM result r LEFT JOIN models m ON m.wireless_number = r.line_number
GROUP BY m.model
