SELECT DISTINCT 'price' AS cleaner, price AS input_text,
       TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(10, 2)) AS price_value,
       NULL::VARCHAR AS list_value, NULL::BOOLEAN AS is_list
FROM skincare_products
WHERE price IS NOT NULL
UNION ALL
SELECT 'list', ingredients, NULL,
       regexp_replace(translate(ingredients, '[]''*.', ''), ',[[:space:]]+', ',', 'g') AS cleaned,
       strpos(cleaned, ',') > 1
FROM (SELECT ingredients FROM cosmetics_products UNION SELECT clean_ingreds FROM skincare_products)
WHERE ingredients IS NOT NULL
