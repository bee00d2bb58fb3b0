-- reads: listed_ingredients, cosmetics_enriched
WITH counts AS (
    SELECT ingredient, count(*) FILTER (sensitive = '1') AS sensitive_count, count(*) FILTER (oily = '1') AS oily_count
    FROM listed_ingredients
    WHERE rank::DOUBLE BETWEEN 4.5 AND 5
    GROUP BY ingredient
), best AS (
    FROM cosmetics_enriched WHERE rank BETWEEN 4.5 AND 5
)
SELECT *, sensitive_count / (SELECT nullif(count(*), 0) FROM best WHERE sensitive = 1) AS sensitive_share,
       oily_count / (SELECT nullif(count(*), 0) FROM best WHERE oily = 1) AS oily_share,
       if(sensitive_count > 0, row_number() OVER (ORDER BY sensitive_count DESC, ingredient), NULL)::INT
           AS sensitive_place,
       if(oily_count > 0, row_number() OVER (ORDER BY oily_count DESC, ingredient), NULL)::INT AS oily_place
FROM counts
QUALIFY sensitive_place <= 20 OR oily_place <= 20
