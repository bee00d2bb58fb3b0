-- reads: product_members, unified_products_mart
WITH RECURSIVE everything AS (
    SELECT count(DISTINCT product_name) FROM unified_products_mart
), members AS (
    SELECT *, count(*) OVER (PARTITION BY ingredient) / (FROM everything) AS own_support
    FROM product_members
    QUALIFY own_support >= 0.01
), held(product_name, ingredients, newest, set_size, by_chance) AS (
    SELECT product_name, ingredient, ingredient, 1, own_support FROM members
    UNION ALL
    SELECT product_name, ingredients || ',' || ingredient, ingredient, set_size + 1, by_chance * own_support
    FROM held JOIN members USING (product_name)
    WHERE ingredient > newest AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY ingredients, ingredient) >= greatest(20, (FROM everything) / 100)
)
SELECT ingredients, set_size, count(*) AS products, count(*) / (FROM everything) AS support,
       count(*) / (FROM everything) / min(by_chance) AS lift
FROM held
WHERE set_size > 1
GROUP BY ingredients, set_size
