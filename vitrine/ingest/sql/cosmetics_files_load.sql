-- reads: loaded_records
SELECT texts['label'] AS label, texts['brand'] AS brand, texts['name'] AS name, doubles['price'] AS price,
       doubles['rank'] AS rank, texts['ingredients'] AS ingredients, bigints['combination'] AS combination,
       bigints['dry'] AS dry, bigints['normal'] AS normal, bigints['oily'] AS oily, bigints['sensitive'] AS sensitive,
       source_file
FROM loaded_records
WHERE feed = 'cosmetics_products'
