-- reads: judged_files, cosmetics_files_load, skincare_files_load, sales_files_load
WITH feeds AS (
    SELECT table_name, count(*) FILTER (status = 'SUCCESS') AS files_loaded,
           count(*) FILTER (status = 'SKIPPED') AS files_skipped, count(*) FILTER (status = 'FAILED') AS files_failed,
           sum(if(status = 'SUCCESS', good, 0))::BIGINT AS rows_loaded
    FROM unnest(['cosmetics_products', 'skincare_products', 'sales_data']) validated(table_name)
    LEFT JOIN judged_files ON feed = table_name
    GROUP BY table_name
), outcome AS (
    SELECT if(sum(files_failed) > 0, 1, 0) AS exit_code FROM feeds
), checks(table_name, declared, unexpected, other_failures) AS (
    SELECT 'cosmetics_products', 4, [count(*) FILTER (name IS NULL), count(*) FILTER (price < 0)], 0
    FROM cosmetics_files_load
    UNION ALL
    SELECT 'skincare_products', 2, [count(*) FILTER (NOT regexp_full_match(price, '£\d+(\.\d\d?)?'))], 0
    FROM skincare_files_load
    UNION ALL
    SELECT 'sales_data', 2, [0], least(count(*), 1)
    FROM sales_files_load
    WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND TRY_CAST(date AS DATE) > DATE '2024-02-01'
), results AS (
    SELECT table_name, (len(list_filter(unexpected, lambda n: n > 0)) + other_failures)::INT AS checks_failed,
           declared - checks_failed AS checks_passed, list_sum(unexpected)::BIGINT AS unexpected_rows
    FROM checks
    WHERE (FROM outcome) = 0
)
SELECT feeds.*, checks_passed, checks_failed, unexpected_rows, (FROM outcome) AS exit_code
FROM feeds LEFT JOIN results USING (table_name)
