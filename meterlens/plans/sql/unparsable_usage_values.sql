-- plan usage texts that are not plain decimals
SELECT rd_used AS value, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT rd_wireless_number) AS BIGINT) AS lines
FROM usage_items
WHERE rd_item_description = 'Monthly Data Plan' AND @amount@ IS NULL
GROUP BY rd_used
