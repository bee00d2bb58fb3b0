-- reads: cosmetics_enriched
SELECT skin_type, flag = 1 AS suits, count(*) AS products, count(score) AS rated, avg(score) AS mean_rank,
       stddev_samp(score) AS stddev_rank, avg(price) FILTER (price > 0) AS mean_price
FROM (
    SELECT price, if(rank BETWEEN 1 AND 5, rank, NULL) AS score,
           unnest(['dry', 'oily', 'sensitive']) AS skin_type, unnest([dry, oily, sensitive]) AS flag
    FROM cosmetics_enriched
)
WHERE flag IN (0, 1)
GROUP BY skin_type, suits
