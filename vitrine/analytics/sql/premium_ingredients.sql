-- reads: listed_ingredients
WITH means AS (
    SELECT source, ingredient, count(*) AS products, avg(price) AS mean_price, max(price) AS max_price,
           (sum(price) * 100)::HUGEINT * 1000000000000000000 // count(*) AS fine_mean
    FROM listed_ingredients
    WHERE price > 0
    GROUP BY source, ingredient
    HAVING count(*) >= 10
)
SELECT * EXCLUDE (fine_mean), (rank() OVER (PARTITION BY source ORDER BY fine_mean DESC))::INT AS price_rank,
       price_rank <= ceil(count(*) OVER (PARTITION BY source) / 10) AS premium
FROM means
