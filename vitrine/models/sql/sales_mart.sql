-- reads: sales_staged
SELECT * EXCLUDE (sales_person) FROM sales_staged
