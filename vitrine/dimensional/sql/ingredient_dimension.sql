-- reads: listed_ingredients, inventory_substances
WITH reach AS (
    SELECT ingredient, count(*) AS products, count(DISTINCT brand) AS brands FROM listed_ingredients GROUP BY ingredient
), entries AS (
    SELECT *,
           if(regexp_full_match(update_date, '\d\d/\d\d/\d{4}'), try_strptime(update_date, '%d/%m/%Y'), NULL)
               AS updated
    FROM inventory_substances
    QUALIFY row_number()
        OVER (PARTITION BY ingredient ORDER BY updated DESC NULLS LAST, ref_no, functions, restriction) = 1
)
SELECT reach.*, entries.ingredient IS NOT NULL AS registered, ref_no, functions, restriction
FROM reach LEFT JOIN entries USING (ingredient)
