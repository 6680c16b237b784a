-- the line register after applying the change feed
WITH base AS (
  SELECT wireless_number, max((created_at, model IS NOT NULL, model)) AS r
  FROM line_attributes GROUP BY wireless_number
), upd AS (SELECT DISTINCT * FROM line_attribute_updates),
win AS (
  SELECT *, row_number() OVER (PARTITION BY wireless_number, updated_at
                               ORDER BY (op = 'delete') DESC, model DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM upd
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY wireless_number ORDER BY updated_at DESC) AS r2 FROM win WHERE rn = 1
), final AS (SELECT * FROM latest WHERE r2 = 1)
SELECT coalesce(f.wireless_number, b.wireless_number) AS wireless_number,
       CASE WHEN f.wireless_number IS NOT NULL THEN f.created_at ELSE b.r[1] END AS created_at,
       CASE WHEN f.wireless_number IS NOT NULL THEN f.model ELSE b.r[3] END AS model,
       f.updated_at
FROM base b FULL OUTER JOIN final f ON b.wireless_number = f.wireless_number
WHERE f.op IS NULL OR f.op <> 'delete'
