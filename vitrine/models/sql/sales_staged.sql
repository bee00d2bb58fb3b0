SELECT * EXCLUDE (source_file, loaded_at) RENAME (amount AS price) FROM sales_data
