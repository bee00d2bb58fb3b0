-- reads: cosmetics_enriched
SELECT p.*, lower(coalesce(standard, product_type)) AS label_mapped
FROM cosmetics_enriched p LEFT JOIN label_mapping m ON m.source = p.source AND lower(raw) = lower(product_type)
