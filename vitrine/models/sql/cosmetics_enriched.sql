SELECT name AS product_name, brand, label AS product_type,
       regexp_replace(translate(ingredients, '[]''*.', ''), ',[[:space:]]+', ',', 'g') AS ingredients_list,
       TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS price,
       rank, dry, oily, sensitive, 'cosmetics' AS source
FROM (FROM cosmetics_products UNION ALL BY NAME FROM cosmetics_enrichment)
WHERE strpos(ingredients_list, ',') > 1
