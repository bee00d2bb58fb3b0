-- reads: cosmetics_enriched, skincare_enriched
SELECT * REPLACE (
    if(isnan(rank), 'NaN', regexp_replace(rank::VARCHAR::DECIMAL(38, 20)::VARCHAR, '\.?0+$', '')) AS rank,
    dry::VARCHAR AS dry, oily::VARCHAR AS oily, sensitive::VARCHAR AS sensitive
)
FROM cosmetics_enriched
UNION ALL
FROM skincare_enriched
