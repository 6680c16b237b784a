-- lines whose persistence result differs between the items as they are and as repaired
WITH before AS (@query:drop_persistence_job@), repaired AS (@query:usage_repair_job@), after AS (
  WITH usage_items AS (SELECT * FROM repaired), @cycles@, @persistence@
  SELECT * FROM result
)
SELECT CASE WHEN b.percentage IS NULL THEN a.line_number ELSE b.line_number END AS line_number,
       CASE WHEN b.percentage IS NULL THEN 'added' WHEN a.percentage IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.dropped AS dropped_before, a.dropped AS dropped_after, b.underneath AS underneath_before, a.underneath AS underneath_after,
       b.percentage AS percentage_before, a.percentage AS percentage_after
FROM before b FULL JOIN after a ON coalesce('=' || a.line_number, '') = coalesce('=' || b.line_number, '')
WHERE (a.dropped, a.underneath, a.percentage) IS DISTINCT FROM (b.dropped, b.underneath, b.percentage)
