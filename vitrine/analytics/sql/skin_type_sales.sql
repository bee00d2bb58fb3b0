-- reads: valid_sales, cosmetics_enriched
WITH linked AS (
    SELECT lower(trim(product_name, E' \t\n\x0b\f\r')) AS name, skin_type, count(*) FILTER (flag = 1) > 0 AS suits,
           coalesce(floor(max(rank) FILTER (rank BETWEEN 1 AND 5)), 0)::INT AS rank_band
    FROM (
        SELECT *, unnest(['dry', 'oily', 'sensitive']) AS skin_type, unnest([dry, oily, sensitive]) AS flag
        FROM cosmetics_enriched
    )
    GROUP BY name, skin_type
)
SELECT skin_type, suits, rank_band, count(DISTINCT name) AS products_sold, sum(boxes_shipped)::BIGINT AS boxes,
       sum(amount)::DECIMAL(24, 2) AS revenue, boxes / products_sold AS boxes_per_product
FROM valid_sales JOIN linked ON name = lower(trim(product, E' \t\n\x0b\f\r'))
GROUP BY skin_type, suits, rank_band
