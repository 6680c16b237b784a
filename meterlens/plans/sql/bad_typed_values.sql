-- UUID columns holding text that is not a UUID
SELECT 'bill_imports' AS table_name, 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS rows
FROM bill_imports WHERE id IS NOT NULL AND NOT regexp_full_match(id, @uuid_regex@) GROUP BY id
UNION ALL
SELECT 'bill_imports', 'account_id', account_id, CAST(count(*) AS BIGINT)
FROM bill_imports WHERE account_id IS NOT NULL AND NOT regexp_full_match(account_id, @uuid_regex@) GROUP BY account_id
UNION ALL
SELECT 'usage_items', 'general_id', general_id, CAST(count(*) AS BIGINT)
FROM usage_items WHERE general_id IS NOT NULL AND NOT regexp_full_match(general_id, @uuid_regex@) GROUP BY general_id
