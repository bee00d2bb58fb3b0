SELECT * EXCLUDE (sales_person, loaded_at) RENAME (amount AS price) FROM sales_data
