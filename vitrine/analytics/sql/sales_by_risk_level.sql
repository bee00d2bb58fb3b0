-- reads: product_risk_flags, valid_sales
WITH worst AS (
    SELECT lower(trim(product_name, E' \t\n\x0b\f\r')) AS name,
           arg_max(highest_risk, list_position(['Baixo', 'Médio', 'Alto', 'Muito Alto'], highest_risk)) AS highest_risk
    FROM product_risk_flags
    GROUP BY name
)
SELECT country, if(name IS NULL, 'unlinked', highest_risk) AS highest_risk, count(*) AS sale_count,
       sum(boxes_shipped)::BIGINT AS boxes, sum(amount)::DECIMAL(24, 2) AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY country), 0) AS revenue_share
FROM valid_sales LEFT JOIN worst ON name = lower(trim(product, E' \t\n\x0b\f\r'))
GROUP BY 1, 2
