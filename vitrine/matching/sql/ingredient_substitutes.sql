-- reads: product_members, inventory_substances, annex_substances
WITH compared AS (
    FROM product_members QUALIFY count(*) OVER (PARTITION BY product_name) >= 5
), held AS (
    SELECT *, count(*) OVER (PARTITION BY ingredient) AS n FROM compared QUALIFY n >= 5
), weights AS (
    SELECT a.ingredient, c.ingredient AS companion,
           ln((SELECT count(DISTINCT product_name) FROM compared) * count(*) / (a.n * c.n)) AS weight
    FROM held AS a JOIN held AS c ON a.product_name = c.product_name AND a.ingredient <> c.ingredient
    GROUP BY a.ingredient, companion, a.n, c.n
), profiles AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY ingredient)) AS length FROM weights WHERE weight > 0
), roles AS (
    SELECT DISTINCT ingredient, lower(trim(item, E' \t\n\x0b\f\r')) AS role,
           ingredient IN (SELECT ingredient FROM annex_substances WHERE annex IN ('II', 'III')) AS regulated
    FROM inventory_substances, unnest(string_split(functions, ',')) AS items(item)
    WHERE role <> '' AND ingredient IN (SELECT ingredient FROM held)
), allowed AS (
    SELECT DISTINCT a.ingredient, b.ingredient AS substitute
    FROM roles AS a JOIN roles AS b ON a.role = b.role AND a.regulated AND NOT b.regulated
), cosines AS (
    SELECT a.ingredient, substitute, sum(a.weight * b.weight) / (a.length * b.length) AS similarity
    FROM allowed
    JOIN profiles AS a USING (ingredient)
    JOIN profiles AS b ON b.ingredient = substitute AND a.companion = b.companion
    GROUP BY a.ingredient, substitute, a.length, b.length
)
SELECT ingredient, (row_number() OVER ranking)::INT AS place, substitute, similarity
FROM cosines
WINDOW ranking AS (PARTITION BY ingredient ORDER BY round(similarity, 9) DESC, substitute)
QUALIFY place <= 5
