-- reads: valid_sales
SELECT country, count(*) AS sale_count, quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.95) AS p95_days,
       quantile_cont(days, 0.99) AS p99_days, max(days)::INT AS max_days
FROM (SELECT country, load_day - sale_date AS days FROM valid_sales)
GROUP BY country
