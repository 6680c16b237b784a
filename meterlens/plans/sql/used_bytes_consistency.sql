-- items whose byte or megabyte amount disagrees with the usage text
WITH i AS (
  SELECT general_id, rd_wireless_number AS line_number, rd_bill_cycle_date AS cycle, rd_item_description,
         rd_used, @amount@ AS amount, pd_used_in_bytes, pd_used
  FROM usage_items WHERE pd_used_in_bytes IS NOT NULL OR pd_used IS NOT NULL
), c AS (
  SELECT *, amount * 1073741824 AS eb, amount * 1024 AS em FROM i
), p AS (
  SELECT *,
         CASE WHEN amount IS NULL THEN 'unreadable_amount'
              WHEN pd_used_in_bytes IS NOT NULL AND abs(pd_used_in_bytes - eb) > 0.5
                   AND pd_used IS NOT NULL AND abs(pd_used - em) > 0.5 THEN 'bytes_and_megabytes_mismatch'
              WHEN pd_used_in_bytes IS NOT NULL AND abs(pd_used_in_bytes - eb) > 0.5 THEN 'bytes_mismatch'
              WHEN pd_used IS NOT NULL AND abs(pd_used - em) > 0.5 THEN 'megabytes_mismatch' END AS problem
  FROM c
)
SELECT general_id, line_number, cycle, rd_item_description, rd_used, pd_used_in_bytes, pd_used,
       CAST(round(eb) AS DECIMAL(38, 0)) AS expected_bytes, CAST(round(em) AS BIGINT) AS expected_megabytes, problem
FROM p WHERE problem IS NOT NULL
