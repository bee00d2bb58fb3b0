-- reads: judged_files, loaded_records
WITH files AS (
    SELECT feed, file_name AS source_file, names, string_split(CASE feed
        WHEN 'cosmetics_products' THEN 'label brand name price rank ingredients combination dry normal oily sensitive'
        WHEN 'skincare_products' THEN 'product_name product_url product_type clean_ingreds price'
        WHEN 'sales_data' THEN 'sales_person country product date amount boxes_shipped'
        WHEN 'ingredient_inventory' THEN 'ref_no inci_name registry_no description restriction functions update_date'
        ELSE 'entry_no inci_name ref_no max_percent conditions' END, ' ') AS declared
    FROM judged_files
    WHERE status = 'SUCCESS'
), cells AS (
    SELECT feed, source_file, name,
           CASE WHEN name NOT IN declared THEN 'unknown' WHEN name NOT IN names THEN 'absent' ELSE 'none' END AS drift,
           CASE WHEN drift = 'unknown' OR feed = 'skincare_products' THEN texts[name]
                WHEN name IN ('price', 'rank', 'amount', 'max_percent')
                    THEN if(doubles[name] = 0, 0, doubles[name])::TEXT
                WHEN name IN ('combination', 'dry', 'normal', 'oily', 'sensitive', 'boxes_shipped', 'ref_no')
                    THEN bigints[name]::TEXT
                ELSE texts[name] END AS value
    FROM (SELECT *, unnest(list_distinct(names || declared)) AS name FROM files)
    LEFT JOIN loaded_records USING (feed, source_file)
)
SELECT feed AS table_name, source_file, name AS column_name, drift, count(value) AS filled,
       count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY ALL
