-- lines billed under more than one account
SELECT rd_wireless_number AS line_number, CAST(count(DISTINCT rd_account_number) AS BIGINT) AS accounts,
       list_sort(list(DISTINCT rd_account_number)) AS account_numbers
FROM usage_items
WHERE rd_wireless_number IS NOT NULL AND rd_account_number IS NOT NULL
GROUP BY rd_wireless_number
HAVING count(DISTINCT rd_account_number) > 1
