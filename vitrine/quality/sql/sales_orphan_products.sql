-- reads: valid_sales, unified_products_mart
SELECT product, count(*) AS sale_count, sum(amount)::DECIMAL(24, 2) AS revenue,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       EXISTS (
           FROM unified_products_mart
           WHERE lower(trim(product_name, E' \t\n\x0b\f\r')) = lower(trim(product, E' \t\n\x0b\f\r'))
       ) AS fixable
FROM valid_sales ANTI JOIN unified_products_mart ON product = product_name
GROUP BY product
