-- plan usage per line and cycle with account ids and device model
WITH @cycles@, bills AS (
  SELECT DISTINCT rd_wireless_number AS line_number, rd_bill_cycle_date AS cycle, lower(general_id) AS id
  FROM usage_items WHERE rd_item_description = 'Monthly Data Plan' AND general_id IS NOT NULL
), owners AS (
  SELECT DISTINCT lower(id) AS id, lower(account_id) AS account_id FROM bill_imports
  WHERE id IS NOT NULL AND account_id IS NOT NULL
), acc AS (
  SELECT b.line_number, b.cycle, list_sort(list(DISTINCT o.account_id)) AS account_ids
  FROM bills b JOIN owners o ON b.id = o.id GROUP BY b.line_number, b.cycle
), models AS (
  SELECT wireless_number, arg_max(model, (created_at, model IS NOT NULL, model)) AS model
  FROM line_attributes GROUP BY wireless_number
)
SELECT c.line_number, c.cycle, c.gigabytes, coalesce(a.account_ids, CAST([] AS VARCHAR[])) AS account_ids, m.model
FROM cycles c
LEFT JOIN acc a ON c.line_number IS NOT DISTINCT FROM a.line_number AND c.cycle = a.cycle
LEFT JOIN models m ON m.wireless_number = c.line_number
