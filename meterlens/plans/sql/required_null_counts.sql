-- nulls per required column
SELECT 'bill_imports' AS table_name, column_name, CAST(nulls AS BIGINT) AS nulls FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE id IS NULL) AS id,
                  count(*) FILTER (WHERE account_id IS NULL) AS account_id,
                  count(*) FILTER (WHERE target_timestamp IS NULL) AS target_timestamp
           FROM bill_imports)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'usage_items', column_name, CAST(nulls AS BIGINT) FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE general_id IS NULL) AS general_id,
                  count(*) FILTER (WHERE rd_bill_cycle_date IS NULL) AS rd_bill_cycle_date,
                  count(*) FILTER (WHERE rd_account_number IS NULL) AS rd_account_number,
                  count(*) FILTER (WHERE rd_wireless_number IS NULL) AS rd_wireless_number,
                  count(*) FILTER (WHERE rd_item_category IS NULL) AS rd_item_category,
                  count(*) FILTER (WHERE rd_date IS NULL) AS rd_date,
                  count(*) FILTER (WHERE rd_item_type IS NULL) AS rd_item_type,
                  count(*) FILTER (WHERE rd_item_description IS NULL) AS rd_item_description,
                  count(*) FILTER (WHERE rd_share_description IS NULL) AS rd_share_description,
                  count(*) FILTER (WHERE rd_usage_period IS NULL) AS rd_usage_period,
                  count(*) FILTER (WHERE rd_allowance IS NULL) AS rd_allowance,
                  count(*) FILTER (WHERE rd_used IS NULL) AS rd_used
           FROM usage_items)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'line_attributes', column_name, CAST(nulls AS BIGINT) FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE wireless_number IS NULL) AS wireless_number,
                  count(*) FILTER (WHERE created_at IS NULL) AS created_at
           FROM line_attributes)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls)
