-- billed numbers missing from the register
SELECT rd_wireless_number AS line_number, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT rd_account_number) AS BIGINT) AS accounts
FROM usage_items
WHERE rd_wireless_number IS NOT NULL
  AND rd_wireless_number NOT IN (SELECT wireless_number FROM line_attributes WHERE wireless_number IS NOT NULL)
GROUP BY rd_wireless_number
