-- reads: sales_staged
FROM sales_staged UNION ALL BY NAME SELECT * RENAME (amount AS price) FROM sales_enrichment
