-- line cycles above their gigabyte allowance
WITH p AS (
  SELECT rd_wireless_number AS line_number, rd_bill_cycle_date AS cycle, @amount@ AS amount,
         CAST(TRY_CAST(NULLIF(regexp_extract(rd_allowance, '^\s*([0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?) GB\s*$', 1), '')
              AS DECIMAL(38, 9)) AS DOUBLE) AS allowance
  FROM usage_items WHERE rd_item_description = 'Monthly Data Plan'
), c AS (
  SELECT line_number, cycle, max(allowance) AS allowance, CAST(sum(amount) AS DOUBLE) AS gigabytes
  FROM p GROUP BY line_number, cycle
)
SELECT line_number, cycle, allowance, gigabytes, gigabytes - allowance AS overage
FROM c WHERE allowance IS NOT NULL AND gigabytes > allowance
