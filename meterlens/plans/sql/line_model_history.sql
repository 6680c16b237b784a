-- every version of each line's attributes
WITH base AS (
  SELECT wireless_number, max((created_at, model IS NOT NULL, model)) AS r
  FROM line_attributes GROUP BY wireless_number
), upd AS (SELECT DISTINCT * FROM line_attribute_updates),
win AS (
  SELECT *, row_number() OVER (PARTITION BY wireless_number, updated_at
                               ORDER BY (op = 'delete') DESC, model DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM upd
), events AS (
  SELECT wireless_number, r[1] AS event_time, 0 AS k, false AS is_delete, r[1] AS created_at, r[3] AS model FROM base
  UNION ALL
  SELECT wireless_number, updated_at, 1, op = 'delete', created_at, model FROM win WHERE rn = 1
), spans AS (
  SELECT *, lead(event_time) OVER (PARTITION BY wireless_number ORDER BY event_time, k) AS valid_to FROM events
)
SELECT wireless_number, event_time AS valid_from, valid_to, created_at, model, valid_to IS NULL AS is_current
FROM spans WHERE NOT is_delete AND NOT (k = 0 AND valid_to IS NOT DISTINCT FROM event_time)
