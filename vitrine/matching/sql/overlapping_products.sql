-- reads: product_members
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS size FROM product_members QUALIFY size >= 5
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*)::INT AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.ingredient = b.ingredient AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.size, b.size
