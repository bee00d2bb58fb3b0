-- reads: listed_ingredients
SELECT DISTINCT product_name, ingredient FROM listed_ingredients WHERE product_name IS NOT NULL
