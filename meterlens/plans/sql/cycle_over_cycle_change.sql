-- usage change between consecutive dated cycles
WITH @cycles@, dated AS (SELECT * FROM cycles WHERE cycle_date IS NOT NULL),
prev AS (
  SELECT *, lag(gigabytes) OVER (PARTITION BY line_number ORDER BY cycle_date, cycle) AS previous_gigabytes
  FROM dated
)
SELECT line_number, cycle, cycle_date, gigabytes, previous_gigabytes,
       gigabytes - previous_gigabytes AS change
FROM prev
