-- persistence totals per main account of the line
WITH @cycles@, @persistence@, counts AS (
  SELECT rd_wireless_number AS line_number, rd_account_number AS account_number, count(*) AS n
  FROM usage_items
  WHERE rd_item_description = 'Monthly Data Plan' AND rd_account_number IS NOT NULL
  GROUP BY 1, 2
), main AS (
  SELECT line_number, arg_min(account_number, (-n, account_number)) AS account_number FROM counts GROUP BY line_number
)
SELECT m.account_number, CAST(count(*) AS BIGINT) AS lines, CAST(sum(r.dropped) AS BIGINT) AS dropped,
       CAST(sum(r.underneath) AS BIGINT) AS underneath,
       CASE WHEN sum(r.dropped) > 0 THEN CAST(sum(r.underneath) AS DOUBLE) / sum(r.dropped) END AS rate
FROM result r LEFT JOIN main m ON m.line_number IS NOT DISTINCT FROM r.line_number
GROUP BY m.account_number
