-- near-miss spellings of the plan description
SELECT rd_item_description AS description, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT rd_wireless_number) AS BIGINT) AS lines
FROM usage_items
WHERE rd_item_description <> 'Monthly Data Plan'
  AND trim(regexp_replace(lower(rd_item_description), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}]+', ' ', 'g')) = 'monthly data plan'
GROUP BY rd_item_description
