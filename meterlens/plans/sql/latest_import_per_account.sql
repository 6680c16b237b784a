-- each account's most recent import
WITH rows AS (
  SELECT lower(account_id) AS account_id, lower(id) AS id, target_timestamp
  FROM bill_imports WHERE account_id IS NOT NULL AND target_timestamp IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY target_timestamp DESC, id ASC) AS rn,
         count(DISTINCT id) OVER (PARTITION BY account_id) AS imports
  FROM rows
)
SELECT account_id, id, target_timestamp, CAST(imports AS BIGINT) AS imports FROM ranked WHERE rn = 1
