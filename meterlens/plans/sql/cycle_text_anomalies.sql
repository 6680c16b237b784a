-- cycle texts not in the 'Mon d, yyyy' form
WITH texts AS (SELECT rd_bill_cycle_date AS cycle, count(*) AS items FROM usage_items GROUP BY 1)
SELECT cycle, CAST(items AS BIGINT) AS items, @month_index_of_cycle@ AS month_index
FROM texts WHERE (@cycle_date_of_cycle@) IS NULL
