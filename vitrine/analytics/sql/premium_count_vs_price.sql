-- reads: listed_products, premium_ingredients
WITH counted AS (
    SELECT source, price::DOUBLE AS price, coalesce(len(list_intersect(items, premiums)), 0)::INT AS premium_count
    FROM listed_products
    LEFT JOIN (SELECT source, list(ingredient) AS premiums FROM premium_ingredients WHERE premium GROUP BY source)
        USING (source)
    WHERE listed_products.price > 0
), sources AS (
    SELECT source,
           if(min(price) < max(price) AND min(premium_count) < max(premium_count),
               corr(premium_count, price), NULL) AS r
    FROM counted
    GROUP BY source
)
SELECT source, premium_count, count(*) AS products, avg(price) AS mean_price,
       median(price) AS median_price, r AS correlation
FROM counted JOIN sources USING (source)
GROUP BY ALL
