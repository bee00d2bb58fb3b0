WITH listings AS (
    SELECT 'cosmetics' AS source, brand AS maker, name, loaded_at, ingredients AS text FROM cosmetics_products
    UNION ALL
    SELECT 'skincare', '', product_url, loaded_at, clean_ingreds FROM skincare_products
), first_listings AS (
    FROM listings
    QUALIFY maker IS NOT NULL AND name IS NOT NULL AND loaded_at > min(loaded_at) OVER (PARTITION BY source)
        AND loaded_at = min(loaded_at) OVER (PARTITION BY source, maker, name)
), listed AS (
    SELECT DISTINCT source, maker, name, make_date(year(loaded_at), if(month(loaded_at) < 7, 1, 7), 1) AS half_year,
           lower(trim(item, E' \t\n\x0b\f\r')) AS ingredient
    FROM first_listings, unnest(string_split(translate(text, '[]''*.', ''), ',')) AS items(item)
    WHERE ingredient <> ''
), held AS (
    FROM listed QUALIFY count(*) OVER (PARTITION BY source, maker, name) >= 2
), halves AS (
    SELECT source, half_year, count(DISTINCT (maker, name)) AS launched FROM held GROUP BY ALL
), counted AS (
    SELECT this.source, this.half_year, ingredient, this.launched AS new_products, earlier.launched AS new_before,
           count(*) FILTER (held.half_year = this.half_year) AS products, count(*) - products AS held_before
    FROM halves AS this
    LEFT JOIN halves AS earlier
        ON earlier.source = this.source AND earlier.half_year = this.half_year - INTERVAL 6 MONTH
    JOIN held ON held.source = this.source AND held.half_year IN (this.half_year, earlier.half_year)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT source, half_year, ingredient, products, new_products, products / new_products AS share,
       held_before / new_before AS previous_share, share - previous_share AS share_change,
       ['losing', 'steady', 'gaining'][sign(products * new_before - held_before * new_products) + 2] AS trend
FROM counted
