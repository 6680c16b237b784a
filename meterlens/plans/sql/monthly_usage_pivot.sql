-- plan usage per line and month number
WITH p AS (
  SELECT rd_wireless_number AS line_number, rd_bill_cycle_date AS cycle, @amount@ AS amount
  FROM usage_items WHERE rd_item_description = 'Monthly Data Plan'
), m AS (SELECT line_number, @month_index_of_cycle@ AS mi, amount FROM p)
SELECT line_number,
  CAST(sum(amount) FILTER (WHERE mi = 1) AS DOUBLE) AS m01, CAST(sum(amount) FILTER (WHERE mi = 2) AS DOUBLE) AS m02,
  CAST(sum(amount) FILTER (WHERE mi = 3) AS DOUBLE) AS m03, CAST(sum(amount) FILTER (WHERE mi = 4) AS DOUBLE) AS m04,
  CAST(sum(amount) FILTER (WHERE mi = 5) AS DOUBLE) AS m05, CAST(sum(amount) FILTER (WHERE mi = 6) AS DOUBLE) AS m06,
  CAST(sum(amount) FILTER (WHERE mi = 7) AS DOUBLE) AS m07, CAST(sum(amount) FILTER (WHERE mi = 8) AS DOUBLE) AS m08,
  CAST(sum(amount) FILTER (WHERE mi = 9) AS DOUBLE) AS m09, CAST(sum(amount) FILTER (WHERE mi = 10) AS DOUBLE) AS m10,
  CAST(sum(amount) FILTER (WHERE mi = 11) AS DOUBLE) AS m11, CAST(sum(amount) FILTER (WHERE mi = 12) AS DOUBLE) AS m12
FROM m GROUP BY line_number
