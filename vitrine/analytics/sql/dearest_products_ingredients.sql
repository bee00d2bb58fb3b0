-- reads: listed_ingredients
WITH sources AS (
    SELECT source, list(price ORDER BY price) AS prices FROM listed_products WHERE price > 0 GROUP BY source
), cutoffs AS (
    SELECT source, n, cutoff_price, len(list_filter(prices, lambda price: price >= cutoff_price)) AS dear
    FROM (SELECT *, len(prices) AS n, prices[(9 * len(prices) + 9) // 10] AS cutoff_price FROM sources)
)
SELECT source, ingredient, cutoff_price, count(*) FILTER (price >= cutoff_price) AS dear_products,
       count(*) AS all_products,
       (dear_products / dear) / (all_products / n) AS lift
FROM listed_ingredients JOIN cutoffs USING (source)
WHERE price > 0
GROUP BY source, ingredient, cutoff_price, n, dear
HAVING dear_products * 50 >= dear
