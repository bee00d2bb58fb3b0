-- reads: skincare_staged
SELECT *, NULL::VARCHAR AS rank, NULL::VARCHAR AS dry, NULL::VARCHAR AS oily, NULL::VARCHAR AS sensitive,
       'skincare' AS source
FROM (
    SELECT product_name, coalesce(brand, 'unknown') AS brand, product_type,
           ingredients_skc_list AS ingredients_list, price_numeric AS price
    FROM skincare_staged LEFT JOIN brand_mapping ON lower(product_name) LIKE '%' || pattern || '%'
    UNION ALL
    SELECT product_name, brand, product_type,
           regexp_replace(translate(clean_ingreds, '[]''*.', ''), ',[[:space:]]+', ',', 'g') AS cleaned,
           TRY_CAST(price::VARCHAR AS DECIMAL(10, 2))
    FROM skincare_enrichment
    WHERE strpos(cleaned, ',') > 1
)
