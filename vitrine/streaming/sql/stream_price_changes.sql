WITH observed AS (
    SELECT product_url, loaded_at, min(price) AS price
    FROM (
        SELECT * REPLACE (TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(10, 2)) AS price)
        FROM skincare_products
    )
    WHERE product_url IS NOT NULL AND price > 0
    GROUP BY ALL
)
SELECT product_url, loaded_at, lag(loaded_at) OVER timeline AS previous_loaded_at,
       lag(price) OVER timeline AS old_price,
       price AS new_price
FROM observed
WINDOW timeline AS (PARTITION BY product_url ORDER BY loaded_at)
QUALIFY abs(new_price - old_price) * 10 >= old_price
