-- reads: reformulation_changes, valid_sales
WITH events AS (
    SELECT brand, name, loaded_at,
           count_if(change = 'added')::INT AS added, count_if(change = 'removed')::INT AS removed,
           loaded_at::DATE AS day, lower(trim(name, E' \t\n\x0b\f\r')) AS link
    FROM reformulation_changes
    GROUP BY brand, name, loaded_at
), sold AS (
    SELECT lower(trim(product, E' \t\n\x0b\f\r')) AS product, sale_date, boxes_shipped FROM valid_sales
)
SELECT brand, name, loaded_at, added, removed,
       sum(if(product = link AND sale_date < day, boxes_shipped, 0))::BIGINT AS boxes_before,
       sum(if(product = link AND sale_date > day, boxes_shipped, 0))::BIGINT AS boxes_after,
       sum(if(product <> link AND sale_date < day, boxes_shipped, 0))::BIGINT AS market_before,
       sum(if(product <> link AND sale_date > day, boxes_shipped, 0))::BIGINT AS market_after,
       coalesce(day BETWEEN first_day + 56 AND last_day - 56, false) AS complete,
       if(complete, boxes_after / nullif(boxes_before, 0) / (nullif(market_after, 0) / nullif(market_before, 0)), NULL)
           AS lift
FROM events
LEFT JOIN sold ON sale_date BETWEEN day - 56 AND day + 56,
     (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM sold)
GROUP BY brand, name, loaded_at, added, removed, day, first_day, last_day
