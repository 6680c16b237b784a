-- the 100 qualifying lines with the most drops
WITH @cycles@, @persistence@
SELECT CAST(row_number() OVER (ORDER BY dropped DESC, line_number ASC NULLS FIRST) AS INT) AS rank,
       line_number, dropped, underneath, percentage
FROM result
ORDER BY dropped DESC, line_number ASC NULLS FIRST
LIMIT 100
