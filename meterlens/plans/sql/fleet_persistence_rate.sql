-- fleet-wide share of drops that stayed low
WITH @cycles@, @persistence@
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(dropped), 0) AS BIGINT) AS dropped,
       CAST(coalesce(sum(underneath), 0) AS BIGINT) AS underneath,
       CASE WHEN sum(dropped) > 0 THEN CAST(sum(underneath) AS DOUBLE) / sum(dropped) END AS rate,
       CAST(count(*) FILTER (WHERE dropped = 0) AS BIGINT) AS lines_without_drops
FROM result
