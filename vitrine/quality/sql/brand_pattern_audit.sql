WITH patterns AS (
    SELECT pattern, count(*) AS mapping_rows FROM brand_mapping WHERE pattern IS NOT NULL GROUP BY pattern
), hits AS (
    SELECT pattern, product_name, count(*) OVER (PARTITION BY product_name) AS rivals
    FROM (SELECT DISTINCT product_name FROM skincare_products)
    JOIN patterns ON lower(product_name) LIKE '%' || pattern || '%'
)
SELECT pattern, mapping_rows, count(product_name) AS titles_hit,
       count(*) FILTER (contains(' ' || lower(product_name) || ' ', ' ' || pattern || ' ')) AS whole_word_hits,
       count(*) FILTER (rivals > 1) AS contested_hits,
       lower(pattern) <> pattern AS has_capitals,
       regexp_matches(pattern, '[a-z]') AND regexp_matches(pattern, '[\x{0370}-\x{04FF}]') AS mixed_script
FROM patterns LEFT JOIN hits USING (pattern)
GROUP BY pattern, mapping_rows
