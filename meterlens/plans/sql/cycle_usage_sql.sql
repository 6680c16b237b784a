-- the analysis' own cycle query
WITH @cycles@
SELECT items AS total, line_number AS line, upper(substring(cycle, 1, 3)) AS month,
       month_index, gigabytes
FROM cycles
ORDER BY month_index ASC NULLS FIRST
