-- reads: valid_sales
SELECT product, count(*) AS sale_count, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r_squared
FROM (
    SELECT product, ln(boxes_shipped) AS y, ln(amount::DOUBLE / boxes_shipped) AS x
    FROM valid_sales
    WHERE amount > 0 AND boxes_shipped > 0
)
GROUP BY product
HAVING count(*) >= 20 AND round(exp(max(x) - min(x)), 12) > 1.01 AND min(y) < max(y)
