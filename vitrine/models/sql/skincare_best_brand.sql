WITH titles AS (
    SELECT DISTINCT product_name,
           regexp_replace(' ' || lower(product_name) || ' ', '[^\pL\pM\p{Nd}]+', ' ', 'g') AS title
    FROM skincare_products
    WHERE product_name IS NOT NULL
), phrases AS (
    SELECT brand, regexp_replace(' ' || lower(pattern) || ' ', '[^\pL\pM\p{Nd}]+', ' ', 'g') AS phrase
    FROM brand_mapping
    WHERE brand IS NOT NULL AND phrase <> ' '
)
SELECT product_name,
       coalesce(first(brand ORDER BY strpos(title, phrase), length(phrase) DESC, brand), 'unknown') AS brand,
       count(DISTINCT brand)::INT AS matched_brands
FROM titles LEFT JOIN phrases ON contains(title, phrase)
GROUP BY product_name
