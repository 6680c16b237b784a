-- registered numbers never billed
SELECT wireless_number, CAST(count(*) AS BIGINT) AS rows, min(created_at) AS created_at
FROM line_attributes
WHERE wireless_number IS NOT NULL
  AND wireless_number NOT IN (SELECT rd_wireless_number FROM usage_items WHERE rd_wireless_number IS NOT NULL)
GROUP BY wireless_number
