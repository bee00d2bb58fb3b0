-- reads: valid_sales, listed_ingredients, annex_substances
WITH recalled AS (
    SELECT lower(trim(product_name, E' \t\n\x0b\f\r')) AS name,
           string_agg(DISTINCT ingredient, ',' ORDER BY ingredient) AS substances
    FROM listed_ingredients JOIN annex_substances USING (ingredient)
    WHERE annex = 'II'
    GROUP BY name
)
SELECT name AS product, country, substances, sum(boxes_shipped)::BIGINT AS boxes,
       sum(amount)::DECIMAL(24, 2) AS revenue,
       max(sale_date) AS last_sale
FROM valid_sales s JOIN recalled ON name = lower(trim(s.product, E' \t\n\x0b\f\r'))
GROUP BY name, country, substances
