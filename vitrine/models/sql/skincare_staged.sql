SELECT product_name, product_type,
       regexp_replace(translate(clean_ingreds, '[]''*.', ''), ',[[:space:]]+', ',', 'g') AS ingredients_skc_list,
       TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(10, 2)) AS price_numeric,
       product_url
FROM skincare_products
WHERE strpos(ingredients_skc_list, ',') > 1
