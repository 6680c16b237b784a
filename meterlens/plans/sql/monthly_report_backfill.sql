-- the persistence result over the items known by the end of each month with imports
WITH imports AS (SELECT lower(id) AS id, min(target_timestamp) AS t FROM bill_imports GROUP BY 1),
months AS (SELECT DISTINCT date_trunc('month', t)::DATE AS month FROM imports WHERE t IS NOT NULL),
known AS (
  SELECT u.* REPLACE ({'month': month, 'number': rd_wireless_number} AS rd_wireless_number)
  FROM usage_items u JOIN imports i ON lower(u.general_id) = i.id JOIN months ON i.t < month + INTERVAL 1 MONTH
), reports AS (
  WITH usage_items AS (SELECT * FROM known), @cycles@, @persistence@
  SELECT * FROM result
)
SELECT line_number.month AS report_month, line_number.number AS line_number, dropped, underneath, percentage FROM reports
