-- spells of low cycles after a high one, in calendar order, and the share still going on after each length
WITH @cycles@, states AS (
  SELECT line_number, row_number() OVER w AS place,
         CASE WHEN gigabytes IS NULL OR isnan(gigabytes) THEN 0 WHEN gigabytes > 10 THEN 1 WHEN gigabytes < 10 THEN -1 ELSE 0 END AS state
  FROM cycles WHERE cycle_date IS NOT NULL
  WINDOW w AS (PARTITION BY line_number ORDER BY cycle_date, cycle)
), heavy AS (
  SELECT line_number FROM states GROUP BY line_number HAVING count(*) FILTER (WHERE state = 1) >= 2
), starts AS (
  SELECT s.line_number, s.place FROM states s
  JOIN states p ON p.line_number IS NOT DISTINCT FROM s.line_number AND p.place = s.place - 1
  JOIN heavy h ON h.line_number IS NOT DISTINCT FROM s.line_number
  WHERE s.state = -1 AND p.state = 1
), ends AS ( -- the first later cycle that isn't low
  SELECT a.line_number, a.place, min(n.place) FILTER (WHERE n.state <> -1) AS stop, max(n.place) AS last
  FROM starts a JOIN states n ON n.line_number IS NOT DISTINCT FROM a.line_number AND n.place >= a.place
  GROUP BY a.line_number, a.place
), spells AS (
  SELECT coalesce(stop, last + 1) - place AS length, stop IS NOT NULL AS recovered FROM ends
), counts AS (
  SELECT k, count(*) FILTER (WHERE length >= k) AS at_risk, count(*) FILTER (WHERE length = k AND recovered) AS recovered,
         count(*) FILTER (WHERE length = k AND NOT recovered) AS censored
  FROM spells, (SELECT unnest(range(1, (SELECT max(length) + 1 FROM spells))) AS k) GROUP BY k
)
SELECT CAST(k AS INT) AS cycles_below, at_risk, recovered, censored,
       product(1 - recovered / at_risk) OVER (ORDER BY k) AS survival
FROM counts
