-- import ids (lower-cased) held by more than one row
SELECT lower(id) AS id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (account_id, target_timestamp)) AS BIGINT) AS versions
FROM bill_imports WHERE id IS NOT NULL
GROUP BY lower(id) HAVING count(*) > 1
