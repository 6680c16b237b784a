-- the summary report's text lines
WITH @cycles@, @persistence@
SELECT 'line_number | percentage ' AS text
UNION ALL
SELECT coalesce(line_number, 'null') || ' | ' || CAST(percentage AS VARCHAR) || '%' FROM result
