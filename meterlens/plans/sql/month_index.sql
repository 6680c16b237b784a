-- month label and number per distinct cycle text
WITH texts AS (SELECT DISTINCT rd_bill_cycle_date AS cycle FROM usage_items)
SELECT cycle, upper(substring(cycle, 1, 3)) AS month, @month_index_of_cycle@ AS month_index
FROM texts
