-- fully equal usage rows present more than once
SELECT general_id, rd_bill_cycle_date, rd_account_number, rd_wireless_number, rd_item_category, rd_date,
       rd_item_type, rd_item_description, rd_share_description, rd_usage_period, rd_allowance, rd_used,
       pd_used_in_bytes, pd_used, CAST(count(*) AS BIGINT) AS copies
FROM usage_items
GROUP BY ALL
HAVING count(*) > 1
