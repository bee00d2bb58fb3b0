-- reads: cosmetics_label_mapped, skincare_label_mapped
SELECT source, label_mapped, count(*) AS products, min(price) AS min_price,
       quantile_cont(price::DOUBLE, 0.25) AS p25, quantile_cont(price::DOUBLE, 0.5) AS p50,
       quantile_cont(price::DOUBLE, 0.75) AS p75, quantile_cont(price::DOUBLE, 0.9) AS p90, max(price) AS max_price
FROM (
    SELECT source, label_mapped, price FROM cosmetics_label_mapped
    UNION ALL SELECT source, label_mapped, price FROM skincare_label_mapped
)
WHERE price > 0
GROUP BY source, label_mapped
