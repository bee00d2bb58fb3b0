-- reads: product_members, formula_near_copies
WITH RECURSIVE links(product_name, other) AS (
    SELECT product_a, product_b FROM formula_near_copies UNION ALL SELECT product_b, product_a FROM formula_near_copies
), reach(origin, product_name) AS (
    SELECT product_name, product_name FROM product_members GROUP BY product_name HAVING count(*) >= 5
    UNION
    SELECT origin, other FROM reach JOIN links USING (product_name)
)
SELECT origin AS product_name, min(reach.product_name) AS family, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.product_name = origin) AS direct_copies
FROM reach
GROUP BY origin
