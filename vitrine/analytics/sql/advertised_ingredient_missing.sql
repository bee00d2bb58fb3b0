-- reads: listed_products, inventory_substances
WITH products AS (
    SELECT product_name, flatten(list(items)) AS items, string_split(lower(product_name), ' ') AS words
    FROM listed_products
    GROUP BY product_name
), openings AS (
    SELECT product_name, items, unnest(list_distinct(words)) AS word FROM products
)
SELECT DISTINCT product_name, ingredient AS substance,
       len(list_filter(items, lambda item: contains(item, ingredient))) > 0 AS inside_other
FROM openings JOIN inventory_substances ON word = split_part(ingredient, ' ', 1)
WHERE length(ingredient) >= 4 AND NOT contains(ingredient, ',') AND NOT list_contains(items, ingredient)
  AND contains(' ' || lower(product_name) || ' ', ' ' || ingredient || ' ')
