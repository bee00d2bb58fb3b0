-- reads: model_build_all
WITH built AS (
    SELECT selection, unnest(models) AS model, depth
    FROM (VALUES
        ('+tag:gold', 0, ['stg_cosmetics_products', 'stg_skincare_products', 'stg_sales_data']),
        ('+tag:gold', 1, ['int_cosmetics_enrichment', 'int_skincare_enrichment', 'mart_sales']),
        ('+tag:gold', 2, ['mart_unified_products']),
        ('tag:silver', 0, ['int_cosmetics_enrichment', 'int_skincare_enrichment', 'int_sales_enrichment']),
        ('tag:silver', 1, ['int_cosmetics_pre_mart', 'int_skincare_pre_mart']),
        ('int_skincare_enrichment+', 0, ['int_skincare_enrichment']),
        ('int_skincare_enrichment+', 1, ['int_skincare_pre_mart', 'mart_unified_products'])
    ) levels(selection, depth, models)
)
SELECT selection, model, depth, row_count FROM built JOIN model_build_all USING (model)
