-- reads: valid_sales
WITH ranked AS (
    SELECT date_trunc('quarter', sale_date)::DATE AS quarter, sales_person, sum(amount)::DECIMAL(24, 2) AS revenue,
           count(DISTINCT product) AS products, count(DISTINCT country) AS countries,
           (rank() OVER (PARTITION BY quarter ORDER BY sum(amount) DESC))::INT AS place
    FROM valid_sales
    WHERE sales_person IS NOT NULL
    GROUP BY quarter, sales_person
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked earlier
    ON earlier.sales_person = ranked.sales_person AND earlier.quarter + INTERVAL 3 MONTH = ranked.quarter
