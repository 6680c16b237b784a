-- usage items whose import does not exist
WITH parents AS (SELECT DISTINCT lower(id) AS id FROM bill_imports WHERE regexp_full_match(id, @uuid_regex@))
SELECT lower(general_id) AS general_id, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT rd_wireless_number) AS BIGINT) AS lines
FROM usage_items
WHERE general_id IS NOT NULL AND lower(general_id) NOT IN (SELECT id FROM parents)
GROUP BY lower(general_id)
