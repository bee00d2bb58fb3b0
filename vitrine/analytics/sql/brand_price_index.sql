-- reads: cosmetics_label_mapped, skincare_label_mapped
WITH compared AS (
    SELECT source, brand, price / quantile_disc(price, 0.5) OVER (PARTITION BY source, label_mapped) AS ratio
    FROM (FROM cosmetics_label_mapped UNION ALL FROM skincare_label_mapped)
    WHERE price > 0 AND label_mapped IS NOT NULL
)
SELECT source, brand, count(*) AS products, geomean(ratio) AS price_index
FROM compared
WHERE brand IS NOT NULL
GROUP BY source, brand
