-- reads: inventory_substances, annex_substances, listed_ingredients
WITH RECURSIVE numbers AS (
    SELECT DISTINCT ingredient, trim(unnest(string_split(registry_no, '/')), E' \t\n\x0b\f\r') AS number
    FROM inventory_substances
), links AS (
    SELECT a.ingredient, b.ingredient AS other
    FROM numbers a JOIN numbers b USING (number) WHERE number NOT IN ('', '-')
), reach(name, ingredient) AS (
    SELECT ingredient, ingredient FROM inventory_substances
    UNION
    SELECT name, other FROM reach JOIN links USING (ingredient)
)
SELECT name, min(ingredient) AS group_name, count(*) AS group_size,
       bool_or(ingredient IN (SELECT ingredient FROM annex_substances WHERE annex = 'II')) AS prohibited,
       (SELECT count(*) FROM listed_ingredients listed WHERE listed.ingredient = name) AS products
FROM reach
GROUP BY name
