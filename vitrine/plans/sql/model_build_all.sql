-- reads: cosmetics_staged, cosmetics_label_mapped, skincare_label_mapped, sales_enriched
-- reads: unified_products_mart, sales_mart
SELECT 'stg_cosmetics_products' AS model, 'staging' AS layer, 'view' AS materialized, count(*) AS row_count,
       11 AS column_count
FROM cosmetics_staged
UNION ALL SELECT 'stg_skincare_products', 'staging', 'view', count(*), 5 FROM skincare_staged
UNION ALL SELECT 'stg_sales_data', 'staging', 'view', count(*), 6 FROM sales_staged
UNION ALL SELECT 'int_cosmetics_enrichment', 'intermediate', 'table', count(*), 10 FROM cosmetics_enriched
UNION ALL SELECT 'int_skincare_enrichment', 'intermediate', 'table', count(*), 10 FROM skincare_enriched
UNION ALL SELECT 'int_sales_enrichment', 'intermediate', 'table', count(*), 6 FROM sales_enriched
UNION ALL SELECT 'int_cosmetics_pre_mart', 'intermediate', 'table', count(*), 11 FROM cosmetics_label_mapped
UNION ALL SELECT 'int_skincare_pre_mart', 'intermediate', 'table', count(*), 11 FROM skincare_label_mapped
UNION ALL SELECT 'mart_unified_products', 'marts', 'table', count(*), 10 FROM unified_products_mart
UNION ALL SELECT 'mart_sales', 'marts', 'table', count(*), 5 FROM sales_mart
