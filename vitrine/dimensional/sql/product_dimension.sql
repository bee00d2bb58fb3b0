-- reads: unified_products_mart
SELECT md5(length(product_name) || ':' || product_name || length(brand) || ':' || brand) AS product_key,
       product_name, brand, source, product_type, price, ingredients_list, count(*) OVER pair AS mart_rows
FROM unified_products_mart
WHERE product_name IS NOT NULL AND brand IS NOT NULL
WINDOW pair AS (PARTITION BY product_name, brand)
QUALIFY row_number() OVER (pair ORDER BY source, price DESC NULLS LAST, product_type NULLS LAST, ingredients_list) = 1
