-- reads: valid_sales
SELECT sale_date, country, count(*) FILTER (NOT late) AS sale_count,
       coalesce(sum(boxes_shipped) FILTER (NOT late), 0)::BIGINT AS boxes,
       coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(24, 2) AS revenue,
       count(*) FILTER (late) AS late_count, coalesce(sum(amount) FILTER (late), 0)::DECIMAL(24, 2) AS late_revenue
FROM (SELECT *, load_day - sale_date > 7 AS late FROM valid_sales)
GROUP BY sale_date, country
