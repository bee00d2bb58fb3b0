-- reads: listed_products
SELECT source, brand, product_name, (count(DISTINCT ingredient) FILTER (term IS NOT NULL))::INT AS risky_ingredients,
       coalesce(string_agg(DISTINCT term, ',' ORDER BY term), '') AS risk_terms,
       ['Baixo', 'Médio', 'Alto', 'Muito Alto'][max(level)] AS highest_risk
FROM (SELECT source, brand, product_name, unnest(items || ['']) AS ingredient FROM listed_products)
LEFT JOIN (
    VALUES ('linalool', 1), ('sulfate', 2), ('paraben', 3), ('fragrance', 3), ('phthalate', 3), ('formaldehyde', 4)
) risks(term, level) ON contains(ingredient, term)
GROUP BY source, brand, product_name
