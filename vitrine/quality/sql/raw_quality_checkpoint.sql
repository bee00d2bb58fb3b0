-- reads: dated_sales
WITH row_checks(table_name, check_name, element_count, unexpected_count) AS (
    SELECT 'cosmetics_products', 'name_not_null', count(*), count(*) FILTER (name IS NULL) FROM cosmetics_products
    UNION ALL
    SELECT 'cosmetics_products', 'price_min_0', count(*), count(*) FILTER (price < 0) FROM cosmetics_products
    UNION ALL
    SELECT 'skincare_products', 'price_format', count(*),
           count(*) FILTER (NOT regexp_full_match(price, '£\d+(\.\d\d?)?'))
    FROM skincare_products
), checks AS (
    SELECT table_name, check_name, unexpected_count = 0 AS success, element_count, unexpected_count FROM row_checks
    UNION ALL BY NAME
    SELECT *, true AS success
    FROM (VALUES ('cosmetics_products', 'source_file_exists'), ('cosmetics_products', 'loaded_at_exists'),
                 ('skincare_products', 'clean_ingreds_is_text'), ('sales_data', 'boxes_shipped_is_integer')
    ) schema_checks(table_name, check_name)
    UNION ALL BY NAME
    SELECT 'sales_data' AS table_name, 'date_max_today' AS check_name, max(sale_date) AS observed,
           coalesce(observed <= DATE '2024-02-01', true) AS success
    FROM dated_sales
)
SELECT *, bool_and(success) OVER () AS run_success FROM checks
