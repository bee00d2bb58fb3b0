-- reads: listed_products
SELECT * EXCLUDE (items), list_position(items, ingredient) AS position, len(items)::INT AS list_length
FROM (SELECT *, unnest(list_distinct(items)) AS ingredient FROM listed_products)
