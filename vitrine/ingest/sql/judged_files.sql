-- reads: parsed_records
WITH files AS (
    SELECT DISTINCT feed, file_name FROM landing_records
    WHERE feed IN ('cosmetics_products', 'skincare_products', 'sales_data', 'ingredient_inventory',
                   'annex_ii', 'annex_iii', 'annex_iv', 'annex_v')
), headers AS (
    SELECT feed, file_name, text AS header, list_transform(
        fields, lambda field: trim(regexp_replace(lower(field), '[^\pL\p{Nd}]+', '_', 'g'), '_')
    ) AS names
    FROM parsed_records
    WHERE is_header
), counted AS (
    SELECT feed, file_name, header, names,
           count(is_header) AS records, count(*) FILTER (len(fields) <= len(names)) AS good
    FROM files
    LEFT JOIN headers USING (feed, file_name)
    LEFT JOIN (FROM parsed_records WHERE NOT is_header) USING (feed, file_name)
    GROUP BY ALL
)
SELECT *, CASE WHEN names IS NULL OR (good < records AND feed <> 'ingredient_inventory') THEN 'SKIPPED'
               WHEN list_unique(names) < len(names) THEN 'FAILED'
               ELSE 'SUCCESS' END AS status
FROM counted
