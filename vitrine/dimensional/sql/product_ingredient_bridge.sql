-- reads: listed_ingredients
SELECT product_name, brand, ingredient, min(position) AS position, count(*) AS listed_in,
       count(*) = mart_rows AS in_all_rows
FROM listed_ingredients
JOIN (SELECT product_name, brand, count(*) AS mart_rows FROM listed_products GROUP BY ALL) USING (product_name, brand)
GROUP BY product_name, brand, ingredient, mart_rows
