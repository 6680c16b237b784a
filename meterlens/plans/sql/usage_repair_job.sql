-- every different usage item once, with dates, amounts, ids and plan descriptions in their usual form
WITH items AS (SELECT DISTINCT * FROM usage_items), parts AS (
  SELECT *, trim(rd_bill_cycle_date, E' \t\r\n') AS cycle, regexp_full_match(rd_date, '\d{2}/\d{2}/\d{4}') AS slashes,
         regexp_extract(rd_used, '^\s*([+-]?(?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*(?:GB)?\s*$', 1) AS number
  FROM items
), dates AS (
  SELECT *, coalesce(
    CASE WHEN regexp_full_match(cycle, '(?i)[a-z]{3} \d{1,2}, \d{4}') THEN try_strptime(cycle, '%b %d, %Y') END,
    CASE WHEN regexp_full_match(cycle, '(?i)[a-z]+ \d{1,2}, \d{4}') THEN try_strptime(cycle, '%B %d, %Y') END,
    CASE WHEN regexp_full_match(cycle, '(?i)\d{1,2} [a-z]{3} \d{4}') THEN try_strptime(cycle, '%d %b %Y') END,
    CASE WHEN regexp_full_match(cycle, '\d{4}-\d{2}-\d{1,2}') THEN try_strptime(cycle, '%Y-%m-%d') END) AS day
  FROM parts
)
SELECT lower(general_id) AS general_id, coalesce(strftime(day, '%b %-d, %Y'), rd_bill_cycle_date) AS rd_bill_cycle_date,
       rd_account_number, rd_wireless_number, rd_item_category,
       CASE WHEN slashes THEN coalesce(strftime(try_strptime(rd_date, '%m/%d/%Y'), '%Y-%m-%d'), rd_date) ELSE rd_date END AS rd_date,
       rd_item_type,
       CASE WHEN trim(regexp_replace(lower(rd_item_description), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}]+', ' ', 'g'))
            = 'monthly data plan' THEN 'Monthly Data Plan' ELSE rd_item_description END AS rd_item_description,
       rd_share_description, rd_usage_period, rd_allowance,
       CASE WHEN number <> '' THEN replace(number, ',', '') ELSE rd_used END AS rd_used,
       pd_used_in_bytes, pd_used
FROM dates
