-- reads: loaded_records
SELECT texts['product_name'] AS product_name, texts['product_url'] AS product_url,
       texts['product_type'] AS product_type,
       texts['clean_ingreds'] AS clean_ingreds, texts['price'] AS price, source_file
FROM loaded_records
WHERE feed = 'skincare_products'
