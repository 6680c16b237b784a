-- days from each import's earliest dated cycle to its import date
WITH imported AS (
  SELECT lower(id) AS id, min(target_timestamp) AS imported_at FROM bill_imports
  WHERE id IS NOT NULL GROUP BY lower(id) HAVING min(target_timestamp) IS NOT NULL
), dated AS (
  SELECT lower(general_id) AS id, min(@cycle_date_of_cycle@) AS cycle_date
  FROM (SELECT general_id, rd_bill_cycle_date AS cycle FROM usage_items WHERE general_id IS NOT NULL)
  GROUP BY lower(general_id)
)
SELECT i.id, d.cycle_date, i.imported_at,
       CAST(date_diff('day', d.cycle_date, CAST(i.imported_at AS DATE)) AS INT) AS lag_days
FROM imported i JOIN dated d ON i.id = d.id
WHERE d.cycle_date IS NOT NULL
