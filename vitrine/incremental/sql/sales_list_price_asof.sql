-- reads: valid_sales
WITH listings AS (
    SELECT name, brand, make_timestamp(epoch_us(loaded_at))::DATE AS listed_on,
           price::VARCHAR::DECIMAL(20, 2) AS list_price
    FROM cosmetics_products
    WHERE brand IS NOT NULL AND price > 0 AND price < 1e7
    QUALIFY row_number() OVER (PARTITION BY name, listed_on ORDER BY loaded_at DESC, list_price DESC, brand) = 1
)
SELECT month, brand, count(*) AS sale_count, sum(amount)::DECIMAL(24, 2) AS revenue,
       sum(boxes_shipped * list_price)::DECIMAL(38, 2) AS list_value
FROM valid_sales ASOF LEFT JOIN listings ON product = name AND sale_date >= listed_on
GROUP BY month, brand
