-- row counts before and after deleting requested imports and their items
WITH gone AS (
  SELECT DISTINCT lower(id) AS id FROM bill_imports
  WHERE lower(id) IN (SELECT lower(id) FROM import_deletions WHERE id IS NOT NULL)
)
SELECT 'bill_imports' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE lower(id) IN (SELECT id FROM gone)) AS BIGINT) AS rows_deleted,
       CAST(count(*) FILTER (WHERE id IS NULL OR lower(id) NOT IN (SELECT id FROM gone)) AS BIGINT) AS rows_after
FROM bill_imports
UNION ALL
SELECT 'usage_items', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE lower(general_id) IN (SELECT id FROM gone)) AS BIGINT),
       CAST(count(*) FILTER (WHERE general_id IS NULL OR lower(general_id) NOT IN (SELECT id FROM gone)) AS BIGINT)
FROM usage_items
