-- reads: valid_sales
WITH products AS (
    SELECT year(sale_date)::INT AS year, product, sum(amount)::DECIMAL(24, 2) AS revenue FROM valid_sales GROUP BY ALL
)
SELECT *, coalesce(sum(revenue) OVER better, 0) / nullif(sum(revenue) OVER (PARTITION BY year), 0) AS share_ahead,
       CASE WHEN share_ahead < 0.8 THEN 'A' WHEN share_ahead < 0.95 THEN 'B' ELSE 'C' END AS revenue_class
FROM products
WINDOW better AS (PARTITION BY year ORDER BY revenue DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
