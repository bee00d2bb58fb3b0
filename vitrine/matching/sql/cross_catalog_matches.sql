WITH products AS (
    SELECT DISTINCT brand, name,
           regexp_replace(lower(strip_accents(brand || name)), '[^\pL\p{Nd}]', '', 'g') AS match_key
    FROM cosmetics_products
), titles AS (
    SELECT DISTINCT product_name, regexp_replace(
        lower(strip_accents(regexp_replace(product_name, ' \d+(\.\d+)? ?([mM][lL]|[gG])$', ''))),
        '[^\pL\p{Nd}]', '', 'g'
    ) AS match_key
    FROM skincare_products
)
SELECT brand, name, product_name, match_key FROM products JOIN titles USING (match_key) WHERE match_key <> ''
