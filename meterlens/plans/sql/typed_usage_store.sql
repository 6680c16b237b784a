-- usage items with typed amount, billing month and month number
WITH u AS (SELECT *, rd_bill_cycle_date AS cycle FROM usage_items)
SELECT general_id, rd_bill_cycle_date, rd_account_number, rd_wireless_number, rd_item_category, rd_date,
       rd_item_type, rd_item_description, rd_share_description, rd_usage_period, rd_allowance, rd_used,
       pd_used_in_bytes, pd_used, @amount@ AS amount,
       CAST(date_trunc('month', @cycle_date_of_cycle@) AS DATE) AS cycle_month,
       @month_index_of_cycle@ AS month_index
FROM u
