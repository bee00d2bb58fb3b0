WITH labels(source, label, in_use, standard) AS (
    SELECT 'cosmetics', lower(label), true, NULL FROM cosmetics_products
    UNION ALL SELECT 'cosmetics', lower(label), true, NULL FROM cosmetics_enrichment
    UNION ALL SELECT 'skincare', lower(product_type), true, NULL FROM skincare_products
    UNION ALL SELECT 'skincare', lower(product_type), true, NULL FROM skincare_enrichment
    UNION ALL SELECT source, lower(raw), false, lower(standard) FROM label_mapping
)
SELECT source, label, count(*) FILTER (in_use) AS product_rows, count(*) FILTER (NOT in_use) AS mapping_rows,
       count(DISTINCT standard) AS standards,
       CASE WHEN mapping_rows = 0 THEN 'unmapped' WHEN standards > 1 THEN 'conflicting'
            WHEN mapping_rows > 1 THEN 'repeated' WHEN product_rows = 0 THEN 'unused' ELSE 'ok' END AS status
FROM labels
WHERE label IS NOT NULL
GROUP BY source, label
