-- reads: delivered_formulas
WITH versions AS (
    SELECT brand, name, loaded_at, flatten(list(items)) AS items
    FROM delivered_formulas WHERE len(items) >= 2 GROUP BY ALL
), steps AS (
    SELECT *, lag(items) OVER timeline AS earlier, lag(loaded_at) OVER timeline AS previous_loaded_at
    FROM versions
    WINDOW timeline AS (PARTITION BY brand, name ORDER BY loaded_at)
)
SELECT brand, name, loaded_at, ingredient, if(list_contains(items, ingredient), 'added', 'removed') AS change,
       previous_loaded_at
FROM (SELECT *, unnest(list_distinct(items || earlier)) AS ingredient FROM steps WHERE earlier IS NOT NULL)
WHERE list_contains(items, ingredient) <> list_contains(earlier, ingredient)
