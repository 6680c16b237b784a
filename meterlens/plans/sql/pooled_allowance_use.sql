-- plan usage of pooled accounts against their lines' allowances
WITH items AS (
  SELECT rd_account_number AS account_number, rd_bill_cycle_date AS cycle, rd_wireless_number AS line, @amount@ AS amount,
         coalesce(starts_with(rd_share_description, 'Pooled'), false) AS pooled,
         TRY_CAST(NULLIF(regexp_extract(rd_allowance, '^\s*([0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?) GB\s*$', 1), '') AS DECIMAL(38, 9)) AS size
  FROM usage_items WHERE rd_item_description = 'Monthly Data Plan'
), allowances AS (
  SELECT account_number, cycle, line, max(size) AS size FROM items GROUP BY ALL
), sums AS (
  SELECT account_number, cycle, CAST(sum(amount) AS DOUBLE) AS gigabytes, bool_or(pooled) AS pooled FROM items GROUP BY ALL
), sizes AS (
  SELECT account_number, cycle, count(*) AS lines, CAST(sum(size) AS DOUBLE) AS allowance, count(*) - count(size) AS lines_without_allowance
  FROM allowances GROUP BY ALL
)
SELECT s.account_number, s.cycle, lines, gigabytes, allowance, lines_without_allowance,
       CASE WHEN allowance <> 0 THEN gigabytes / allowance END AS used_share
FROM sums s JOIN sizes a ON a.account_number IS NOT DISTINCT FROM s.account_number AND a.cycle IS NOT DISTINCT FROM s.cycle
WHERE pooled
