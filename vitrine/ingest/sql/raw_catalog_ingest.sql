-- reads: judged_files
SELECT feed AS table_name, coalesce(file_name, feed) AS source_file, if(f.status = 'SUCCESS', good, 0) AS rows_loaded,
       coalesce(f.status, 'SKIPPED') AS status,
       CASE WHEN file_name IS NULL THEN 'no files'
            WHEN names IS NULL THEN concat_ws(': ', 'no readable header', header)
            WHEN f.status = 'SKIPPED' THEN (records - good) || ' record(s) with broken quoting or too many fields'
            WHEN f.status = 'FAILED' THEN 'column names collide: ' || array_to_string(names, ', ')
       END AS error_message
FROM unnest(['cosmetics_products', 'skincare_products', 'sales_data', 'ingredient_inventory',
             'annex_ii', 'annex_iii', 'annex_iv', 'annex_v']) feeds(feed)
LEFT JOIN judged_files f USING (feed)
UNION ALL
SELECT 'ref_risk_ingredients', 'in-code reference', 6, 'SUCCESS', NULL
