-- reads: listed_ingredients
SELECT source, brand, product_name, ingredient, position, list_length, position / list_length AS relative_position,
       2 * position > list_length AS low_concentration
FROM listed_ingredients
WHERE length(ingredient) >= 4 AND contains(lower(product_name), ingredient)
