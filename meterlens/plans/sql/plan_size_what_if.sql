-- every line's cycles against every offered plan size
WITH @cycles@, sizes AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(rd_allowance, '^\s*([0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?) GB\s*$', 1) AS DECIMAL(38, 9)) AS size
  FROM plan WHERE regexp_matches(rd_allowance, '^\s*([0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?) GB\s*$')
)
SELECT line_number, CAST(size AS DOUBLE) AS plan_gigabytes, count(*) AS cycles,
       count(*) FILTER (WHERE gigabytes > size) AS cycles_over,
       CAST(coalesce(sum(gigabytes - size) FILTER (WHERE gigabytes > size), 0) AS DOUBLE) AS gigabytes_over,
       CAST(coalesce(sum(size - gigabytes) FILTER (WHERE gigabytes <= size), 0) AS DOUBLE) AS gigabytes_unused
FROM (SELECT line_number, cycle, sum(amount) AS gigabytes FROM plan GROUP BY ALL), sizes
WHERE line_number IS NOT NULL AND gigabytes IS NOT NULL AND size IS NOT NULL
GROUP BY line_number, size
