-- sustained drops of qualifying lines
WITH @cycles@, @persistence@
SELECT n.line_number, n.cycle, n.position, n.next_cycle
FROM neighbours n
WHERE n.prev_state = 1 AND n.state = -1 AND n.next_state = -1
  AND EXISTS (SELECT 1 FROM result r WHERE r.line_number IS NOT DISTINCT FROM n.line_number)
