-- reads: valid_sales
SELECT country, year, (row_number() OVER (market ORDER BY revenue DESC, boxes DESC, product))::INT AS place,
       product, revenue, boxes, revenue::DOUBLE / nullif(sum(revenue) OVER market, 0) AS revenue_share
FROM (
    SELECT country, year(sale_date)::INT AS year, product, sum(amount)::DECIMAL(24, 2) AS revenue,
           sum(boxes_shipped)::BIGINT AS boxes
    FROM valid_sales
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY country, year)
QUALIFY place <= 10
