-- reads: valid_sales
WITH calendar AS (
    SELECT country,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM valid_sales))::DATE AS month
    FROM (SELECT DISTINCT country FROM valid_sales)
), months AS (
    SELECT country, month, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS revenue
    FROM calendar LEFT JOIN valid_sales USING (country, month)
    GROUP BY country, month
)
SELECT *, (sum(revenue) OVER (PARTITION BY country, year(month) ORDER BY month))::DECIMAL(24, 2) AS year_to_date,
       revenue::DOUBLE / nullif(lag(revenue, 1) OVER timeline, 0) AS ratio_to_last_month,
       revenue::DOUBLE / nullif(lag(revenue, 12) OVER timeline, 0) AS ratio_to_last_year
FROM months
WINDOW timeline AS (PARTITION BY country ORDER BY month)
