-- lines above 10 GB in at least two cycles
WITH @cycles@
SELECT line_number, CAST(count(*) FILTER (WHERE gigabytes > 10) AS BIGINT) AS high_cycles,
       CAST(count(*) AS BIGINT) AS cycles
FROM cycles
GROUP BY line_number
HAVING count(*) FILTER (WHERE gigabytes > 10) >= 2
