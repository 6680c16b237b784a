-- qualifying lines per persistence percentage
WITH @cycles@, @persistence@
SELECT percentage, CAST(count(*) AS BIGINT) AS lines FROM result GROUP BY percentage
