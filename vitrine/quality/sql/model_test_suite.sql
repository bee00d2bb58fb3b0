-- reads: unified_products_mart, sales_mart
WITH tests(model, test_name, column_name, failures) AS (
    SELECT 'cosmetics_products', 'not_null', 'label', count(*) - count(label) FROM cosmetics_products
    UNION ALL
    SELECT 'skincare_products', 'not_null', 'product_type', count(*) - count(product_type) FROM skincare_products
    UNION ALL
    SELECT 'mart_unified_products', 'not_null', unnest(['product_type', 'brand', 'product_name', 'price']),
           count(*) - unnest([count(product_type), count(brand), count(product_name), count(price)])
    FROM unified_products_mart
    UNION ALL
    SELECT 'mart_sales', 'not_null', unnest(['country', 'product', 'price', 'boxes_shipped']),
           count(*) - unnest([count(country), count(product), count(price), count(boxes_shipped)])
    FROM sales_mart
    UNION ALL
    SELECT 'mart_sales', 'accepted_range', unnest(['price', 'boxes_shipped']),
           unnest([count(*) FILTER (price < 0), count(*) FILTER (boxes_shipped < 0)])
    FROM sales_mart
    UNION ALL
    SELECT 'mart_unified_products', 'expression_is_true', 'price', count(*) FILTER (price < 0)
    FROM unified_products_mart
    UNION ALL
    SELECT 'mart_unified_products', 'not_null_proportion', 'brand', if(count(brand) * 100 < count(*) * 95, 1, 0)
    FROM unified_products_mart
    UNION ALL
    SELECT 'mart_unified_products', 'unique_combination', 'product_name,brand', count(*)
    FROM (SELECT 1 FROM unified_products_mart GROUP BY product_name, brand HAVING count(*) > 1)
)
SELECT model, test_name, column_name, if(test_name = 'not_null_proportion', 'warn', 'error') AS severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM tests
