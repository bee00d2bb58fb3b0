SELECT sales_person, country, product, date, amount, boxes_shipped,
       count(*) - count(loaded_at) AS hand_kept_rows, count(loaded_at) AS delivered_rows
FROM (FROM sales_data UNION ALL BY NAME FROM sales_enrichment)
GROUP BY ALL
HAVING hand_kept_rows > 0 AND delivered_rows > 0
