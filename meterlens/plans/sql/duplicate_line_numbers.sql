-- wireless numbers listed more than once
SELECT wireless_number, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT coalesce(model, chr(0) || 'null')) AS BIGINT) AS models,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM line_attributes GROUP BY wireless_number HAVING count(*) > 1
