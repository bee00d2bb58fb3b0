-- reads: unified_products_mart, sales_mart
SELECT 'mart_unified_products' AS model, product_name AS product, brand AS brand_or_country, price::DOUBLE AS price,
       concat_ws(',', if(brand IS NULL, 'brand_null', NULL), if(price < 0, 'price_negative', NULL),
                 if(price IS NULL, 'price_null', NULL), if(product_name IS NULL, 'product_name_null', NULL),
                 if(product_type IS NULL, 'product_type_null', NULL)) AS failed_tests
FROM unified_products_mart
WHERE failed_tests <> ''
UNION ALL
SELECT 'mart_sales', product, country, price,
       concat_ws(',', if(boxes_shipped < 0, 'boxes_shipped_negative', NULL),
                 if(boxes_shipped IS NULL, 'boxes_shipped_null', NULL), if(country IS NULL, 'country_null', NULL),
                 if(price < 0, 'price_negative', NULL), if(price IS NULL, 'price_null', NULL),
                 if(product IS NULL, 'product_null', NULL)) AS failed_tests
FROM sales_mart
WHERE failed_tests <> ''
