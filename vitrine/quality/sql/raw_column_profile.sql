WITH cells AS (
    SELECT 'cosmetics_products' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cosmetics_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'skincare_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM skincare_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'sales_data', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), declared AS (
    SELECT 'cosmetics_products' AS table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE cosmetics_products)
    UNION ALL SELECT 'skincare_products', column_name, column_type = 'VARCHAR' FROM (DESCRIBE skincare_products)
    UNION ALL SELECT 'sales_data', column_name, column_type = 'VARCHAR' FROM (DESCRIBE sales_data)
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (regexp_full_match(cell, '[[:space:]]*')), NULL) AS blank_count,
       if(is_text, max(length(cell)), NULL)::INT AS max_length,
       min(TRY_CAST(cell AS DOUBLE)) FILTER (NOT is_text AND isfinite(TRY_CAST(cell AS DOUBLE))) AS min_value,
       max(TRY_CAST(cell AS DOUBLE)) FILTER (NOT is_text AND isfinite(TRY_CAST(cell AS DOUBLE))) AS max_value
FROM declared LEFT JOIN cells USING (table_name, column_name)
WHERE column_name NOT IN ('source_file', 'loaded_at')
GROUP BY table_name, column_name, is_text
