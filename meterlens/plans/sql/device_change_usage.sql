-- plan usage in the periods before and after each change of device
WITH versions AS (@query:line_model_history@), named AS (
  SELECT *, trim(regexp_replace(lower(model), '[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}]+', ' ', 'g')) AS device
  FROM versions
), neighbours AS (
  SELECT *, lag(valid_to) OVER w AS ended, lag(device) OVER w AS old_device, lag(model) OVER w AS old_model
  FROM named WINDOW w AS (PARTITION BY wireless_number ORDER BY valid_from)
), starts AS (
  SELECT * FROM neighbours WHERE ended IS DISTINCT FROM valid_from OR device IS DISTINCT FROM old_device
), @cycles@, dated AS (SELECT * FROM cycles WHERE cycle_date IS NOT NULL AND gigabytes IS NOT NULL),
placed AS (  -- the period that a cycle's version belongs to
  SELECT c.line_number, c.gigabytes, (SELECT max(s.valid_from) FROM starts s WHERE s.wireless_number = c.line_number AND s.valid_from <= c.cycle_date) AS start
  FROM dated c JOIN versions v ON v.wireless_number = c.line_number AND c.cycle_date >= v.valid_from AND (v.valid_to IS NULL OR c.cycle_date < v.valid_to)
), used AS (SELECT line_number, start, count(*) AS n, avg(gigabytes) AS mean FROM placed GROUP BY ALL),
periods AS (
  SELECT s.*, coalesce(n, 0) AS n, mean, lag(coalesce(n, 0)) OVER w AS old_n, lag(mean) OVER w AS old_mean
  FROM starts s LEFT JOIN used u ON u.line_number = s.wireless_number AND u.start = s.valid_from
  WINDOW w AS (PARTITION BY s.wireless_number ORDER BY s.valid_from)
)
SELECT wireless_number AS line_number, valid_from AS changed_at, old_model, model AS new_model,
       old_n AS cycles_before, old_mean AS gigabytes_before, n AS cycles_after, mean AS gigabytes_after
FROM periods WHERE ended = valid_from AND model IS NOT NULL AND old_model IS NOT NULL
