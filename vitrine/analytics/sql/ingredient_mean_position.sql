-- reads: listed_ingredients
SELECT ingredient, count(*) AS products, count(*) FILTER (claimed) AS advertised,
       count(*) FILTER (claimed AND standing > 0.5) AS advertised_low, avg(standing) AS mean_position,
       avg(standing) FILTER (claimed) AS mean_advertised,
       avg(standing) FILTER (claimed IS NOT TRUE) AS mean_unadvertised
FROM (
    SELECT ingredient, position / list_length AS standing,
           length(ingredient) >= 4 AND contains(lower(product_name), ingredient) AS claimed
    FROM listed_ingredients
)
GROUP BY ingredient
HAVING advertised > 0
