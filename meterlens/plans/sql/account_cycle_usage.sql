-- plan usage per account and cycle
SELECT rd_account_number AS account_number, rd_bill_cycle_date AS cycle,
       CAST(count(DISTINCT rd_wireless_number) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(@amount@) AS DOUBLE) AS gigabytes
FROM usage_items WHERE rd_item_description = 'Monthly Data Plan'
GROUP BY rd_account_number, rd_bill_cycle_date
