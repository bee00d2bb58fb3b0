-- reads: valid_sales
WITH listings AS (
    SELECT name, loaded_at, loaded_at = min(loaded_at) OVER () AS is_initial FROM cosmetics_products
    UNION ALL
    SELECT product_name, loaded_at, loaded_at = min(loaded_at) OVER () FROM skincare_products
), launches AS (
    SELECT lower(trim(name, E' \t\n\x0b\f\r')) AS link, min(loaded_at)::DATE AS launch,
           date_trunc('month', launch)::DATE AS cohort
    FROM listings
    WHERE name IS NOT NULL
    GROUP BY link
    HAVING NOT bool_or(is_initial)
), months AS (
    SELECT cohort, count(*) AS launched,
           unnest(generate_series(cohort, (SELECT max(month) FROM valid_sales), INTERVAL 1 MONTH))::DATE AS month
    FROM launches
    GROUP BY cohort
), sold AS (
    FROM valid_sales JOIN launches ON link = lower(trim(product, E' \t\n\x0b\f\r')) AND sale_date >= launch
)
SELECT cohort, date_diff('month', cohort, month)::INT AS age_months, launched, count(DISTINCT link) AS products_sold,
       coalesce(sum(boxes_shipped), 0)::BIGINT AS boxes, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY cohort ORDER BY month))::DOUBLE / launched AS earned_per_launch
FROM months LEFT JOIN sold USING (cohort, month)
GROUP BY cohort, month, launched
