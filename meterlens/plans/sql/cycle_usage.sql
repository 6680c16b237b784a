-- plan usage per line and cycle text
WITH @cycles@
SELECT line_number, cycle, items, month_index, cycle_date, gigabytes FROM cycles
