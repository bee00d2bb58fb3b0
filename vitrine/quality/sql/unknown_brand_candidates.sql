WITH titles AS (
    SELECT title, regexp_extract(title, '[^[:space:]]+') AS candidate,
           EXISTS (FROM brand_mapping WHERE title LIKE '%' || pattern || '%') AS matched
    FROM (SELECT DISTINCT lower(product_name) AS title FROM skincare_products)
)
SELECT candidate, count(*) FILTER (NOT matched) AS unmatched_titles, count(*) FILTER (matched) AS matched_titles,
       min(title) FILTER (NOT matched) AS example
FROM titles
WHERE candidate <> ''
GROUP BY candidate
HAVING unmatched_titles >= 2
