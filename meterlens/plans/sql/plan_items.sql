-- data plan items with exact amounts
WITH @plan@
SELECT general_id, line_number, cycle, amount FROM plan
