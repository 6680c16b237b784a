-- plan usage at line, account and overall level
WITH @plan@, p AS (
  SELECT u.rd_account_number AS account_number, u.rd_wireless_number AS line_number, @amount@ AS amount
  FROM usage_items u WHERE u.rd_item_description = 'Monthly Data Plan'
)
SELECT CASE grouping(account_number, line_number) WHEN 0 THEN 'line' WHEN 1 THEN 'account' ELSE 'total' END AS level,
       account_number, line_number, CAST(count(*) AS BIGINT) AS items, CAST(sum(amount) AS DOUBLE) AS gigabytes
FROM p GROUP BY ROLLUP (account_number, line_number)
