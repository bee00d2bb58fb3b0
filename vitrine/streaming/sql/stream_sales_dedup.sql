FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM sales_data)
WINDOW sale AS (PARTITION BY sales_person, country, product, date, amount, boxes_shipped ORDER BY loaded_at)
QUALIFY coalesce(epoch_us(loaded_at) - lag(epoch_us(loaded_at)) OVER sale > 720 * 3600000000, true)
