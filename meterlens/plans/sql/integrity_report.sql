-- violations per integrity and quality check
SELECT 'duplicate_import_ids' AS "check", CAST(count(*) AS BIGINT) AS violations FROM (@query:duplicate_import_ids@)
UNION ALL SELECT 'duplicate_line_numbers', CAST(count(*) AS BIGINT) FROM (@query:duplicate_line_numbers@)
UNION ALL SELECT 'required_nulls', CAST(coalesce(sum(nulls), 0) AS BIGINT) FROM (@query:required_null_counts@)
UNION ALL SELECT 'bad_uuids', CAST(coalesce(sum(rows), 0) AS BIGINT) FROM (@query:bad_typed_values@)
UNION ALL SELECT 'orphan_items', CAST(coalesce(sum(items), 0) AS BIGINT) FROM (@query:orphan_usage_items@)
UNION ALL SELECT 'repeated_usage_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (@query:repeated_usage_rows@)
UNION ALL SELECT 'unreadable_plan_amounts', CAST(coalesce(sum(items), 0) AS BIGINT) FROM (@query:unparsable_usage_values@)
UNION ALL SELECT 'description_variants', CAST(coalesce(sum(items), 0) AS BIGINT) FROM (@query:description_variants@)
UNION ALL SELECT 'cycle_text_anomalies', CAST(coalesce(sum(items), 0) AS BIGINT) FROM (@query:cycle_text_anomalies@)
