-- reads: loaded_records
SELECT bigints['ref_no'] AS ref_no, texts['inci_name'] AS inci_name, texts['registry_no'] AS registry_no,
       texts['description'] AS description, texts['restriction'] AS restriction, texts['functions'] AS functions,
       texts['update_date'] AS update_date, source_file
FROM loaded_records
WHERE feed = 'ingredient_inventory'
