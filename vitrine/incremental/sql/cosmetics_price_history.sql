WITH observed AS (
    SELECT brand, name, loaded_at, max(price::VARCHAR::DECIMAL(10, 2)) AS price
    FROM cosmetics_products
    WHERE brand IS NOT NULL AND name IS NOT NULL AND price >= 0 AND price < 1e7
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY brand, name ORDER BY loaded_at)
            - row_number() OVER (PARTITION BY brand, name, price ORDER BY loaded_at) AS island
    FROM observed
), runs AS (
    SELECT brand, name, price, island, min(loaded_at) AS valid_from, count(*) AS observations FROM islands GROUP BY ALL
)
SELECT brand, name, (row_number() OVER timeline)::INT AS version, price, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current, observations
FROM runs
WINDOW timeline AS (PARTITION BY brand, name ORDER BY valid_from)
