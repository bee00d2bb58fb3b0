-- reads: loaded_records
SELECT texts['sales_person'] AS sales_person, texts['country'] AS country, texts['product'] AS product,
       texts['date'] AS date, doubles['amount'] AS amount, bigints['boxes_shipped'] AS boxes_shipped, source_file
FROM loaded_records
WHERE feed = 'sales_data'
