-- connected groups of accounts sharing lines
WITH RECURSIVE edges AS (
  SELECT DISTINCT rd_account_number AS a, rd_wireless_number AS l FROM usage_items
  WHERE rd_account_number IS NOT NULL AND rd_wireless_number IS NOT NULL
), links AS (
  SELECT DISTINCT e1.a AS a, e2.a AS b FROM edges e1 JOIN edges e2 ON e1.l = e2.l
), reach(a, b) AS (
  SELECT DISTINCT rd_account_number, rd_account_number FROM usage_items WHERE rd_account_number IS NOT NULL
  UNION
  SELECT r.a, k.b FROM reach r JOIN links k ON r.b = k.a
), comp AS (SELECT a, min(b) AS component FROM reach GROUP BY a)
SELECT a AS account_number, component,
       CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size
FROM comp
