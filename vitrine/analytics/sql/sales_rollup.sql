-- reads: valid_sales
SELECT ['month', 'product', 'country', 'total'][1 + grouping(country) + grouping(product) + grouping(month)] AS level,
       country, product, month, count(*) AS sale_count, sum(boxes_shipped)::BIGINT AS boxes,
       sum(amount)::DECIMAL(24, 2) AS revenue, revenue::DOUBLE / nullif(boxes, 0) AS price_per_box
FROM valid_sales
GROUP BY ROLLUP (country, product, month)
HAVING count(*) > 0
