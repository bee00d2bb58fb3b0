-- reads: listed_ingredients, annex_substances
SELECT source, brand, product_name, ingredient, annex, count(DISTINCT entry_no)::INT AS entries,
       min(max_percent) AS strictest_percent, annex = 'II' AS prohibited
FROM listed_ingredients JOIN annex_substances USING (ingredient)
GROUP BY source, brand, product_name, ingredient, annex
