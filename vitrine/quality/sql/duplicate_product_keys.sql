-- reads: unified_products_mart
SELECT product_name, brand, count(*) AS row_count, count(DISTINCT m) AS variants, count(DISTINCT source) AS sources,
       count(DISTINCT price) AS prices, count(DISTINCT ingredients_list) AS formulas
FROM unified_products_mart m
GROUP BY product_name, brand
HAVING count(*) > 1
