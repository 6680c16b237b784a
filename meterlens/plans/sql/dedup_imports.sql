-- one row per lower-cased import id, the latest load winning
WITH ranked AS (
  SELECT lower(id) AS id, account_id, target_timestamp,
         row_number() OVER (PARTITION BY lower(id)
                            ORDER BY target_timestamp DESC NULLS LAST, account_id ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY lower(id)) AS copies
  FROM bill_imports WHERE id IS NOT NULL
)
SELECT id, account_id, target_timestamp, CAST(copies AS BIGINT) AS copies FROM ranked WHERE rn = 1
