-- reads: cosmetics_label_mapped
WITH rated AS (
    SELECT label_mapped, price, (rank::VARCHAR::DECIMAL(4, 1) * 10)::BIGINT AS tenths, list_distinct(list_transform(
        string_split(ingredients_list, ','), lambda item: nullif(lower(trim(item, E' \t\n\x0b\f\r')), '')
    )) AS items
    FROM cosmetics_label_mapped
    WHERE rank BETWEEN 1 AND 5 AND price > 0
), types AS (
    SELECT label_mapped, count(*) AS n, sum(price) AS all_price, sum(tenths) AS all_tenths
    FROM rated GROUP BY label_mapped
), held AS (
    SELECT label_mapped, ingredient, count(*) AS products, sum(price) AS price, sum(tenths) AS tenths
    FROM (SELECT *, unnest(items) AS ingredient FROM rated)
    GROUP BY ALL
)
SELECT label_mapped,
       (row_number() OVER (
           PARTITION BY label_mapped
           ORDER BY (tenths * n + 20 * all_tenths) * 1000000000000000 // (products + 20) DESC, ingredient
       ))::INT AS place,
       ingredient, products, tenths / products / 10 AS mean_rank, (price / products) / (all_price / n) AS price_ratio,
       (tenths + 20 * all_tenths / n) / (products + 20) / 10 AS score
FROM held JOIN types USING (label_mapped)
WHERE products >= 3 AND products * 5 <= n AND price * n > all_price * products
QUALIFY place <= 10
