-- reads: valid_sales, product_ingredient_bridge
WITH held AS (
    SELECT DISTINCT lower(trim(product_name, E' \t\n\x0b\f\r')) AS link, ingredient FROM product_ingredient_bridge
), sold AS (
    SELECT *, year(sale_date)::INT AS year, sum(amount) OVER (PARTITION BY year(sale_date)) AS in_year FROM valid_sales
)
SELECT year, ingredient, count(DISTINCT product) AS products_sold, count(*) AS sale_count,
       sum(boxes_shipped)::BIGINT AS boxes, sum(amount)::DECIMAL(24, 2) AS revenue,
       revenue::DOUBLE / nullif(in_year, 0) AS revenue_share
FROM sold LEFT JOIN held ON link = lower(trim(product, E' \t\n\x0b\f\r'))
GROUP BY year, ingredient, in_year
