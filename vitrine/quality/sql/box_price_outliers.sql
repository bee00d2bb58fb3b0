-- reads: valid_sales
WITH priced AS (
    SELECT product, country, sale_date, amount, boxes_shipped,
           ((((amount * 1000)::BIGINT // boxes_shipped + 5) // 10) * 0.01)::DECIMAL(14, 2) AS box_price
    FROM valid_sales
    WHERE boxes_shipped > 0
), usual AS (
    SELECT product, list(box_price ORDER BY box_price)[(count(*) + 1) // 2] AS usual_price
    FROM priced
    GROUP BY product
    HAVING count(*) >= 10
)
FROM priced JOIN usual USING (product) WHERE box_price > 5 * usual_price OR 5 * box_price < usual_price
