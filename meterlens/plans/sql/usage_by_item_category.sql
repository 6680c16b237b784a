-- bill items per category and description
SELECT rd_item_category AS category, rd_item_description AS description, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT rd_wireless_number) AS BIGINT) AS lines, CAST(sum(@amount@) AS DOUBLE) AS amount,
       CAST(count(*) FILTER (WHERE @amount@ IS NULL) AS BIGINT) AS unreadable
FROM usage_items GROUP BY rd_item_category, rd_item_description
