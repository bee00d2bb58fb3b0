-- reads: cosmetics_staged, skincare_staged, cosmetics_label_mapped, skincare_label_mapped, sales_enriched
WITH sizes(subject, raw, staged, branded, enriched, labelled) AS (
    SELECT 'cosmetics', (SELECT count(*) FROM cosmetics_products), count(*), count(*),
           (SELECT count(*) FROM cosmetics_enriched), (SELECT count(*) FROM cosmetics_label_mapped)
    FROM cosmetics_staged
    UNION ALL
    SELECT 'skincare', (SELECT count(*) FROM skincare_products), (SELECT count(*) FROM skincare_staged), count(*),
           (SELECT count(*) FROM skincare_enriched), (SELECT count(*) FROM skincare_label_mapped)
    FROM skincare_staged LEFT JOIN brand_mapping ON lower(product_name) LIKE '%' || pattern || '%'
    UNION ALL
    SELECT 'sales', count(*), count(*), count(*), (SELECT count(*) FROM sales_enriched),
           (SELECT count(*) FROM sales_enriched)
    FROM sales_data
)
SELECT subject, raw AS raw_rows, raw - staged AS dropped_rows, branded - staged AS brand_extra_rows,
       enriched - branded AS added_rows, enriched AS enriched_rows, labelled - enriched AS label_extra_rows,
       if(subject = 'sales', raw, enriched) AS mart_rows
FROM sizes
