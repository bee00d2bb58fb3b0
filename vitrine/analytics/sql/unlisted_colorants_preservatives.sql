-- reads: listed_ingredients, inventory_substances, annex_substances
WITH roles AS (
    SELECT DISTINCT ingredient, lower(trim(unnest(string_split(functions, ',')), E' \t\n\x0b\f\r')) AS role
    FROM inventory_substances
)
SELECT ingredient, role, count(DISTINCT product_name) AS products, count(DISTINCT brand) AS brands
FROM listed_ingredients JOIN roles USING (ingredient)
WHERE role = 'colorant' AND ingredient NOT IN (SELECT ingredient FROM annex_substances WHERE annex = 'IV')
   OR role = 'preservative' AND ingredient NOT IN (SELECT ingredient FROM annex_substances WHERE annex = 'V')
GROUP BY ingredient, role
