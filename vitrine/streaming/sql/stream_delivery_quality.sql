-- reads: dated_sales
SELECT source_file, count(*) AS row_count, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (negative) AS negative_rows,
       count(*) FILTER (sale_date IS NULL) AS bad_date_rows, count(*) FILTER (sale_date > load_day) AS future_rows,
       count(*) FILTER (has_null OR negative OR sale_date IS NULL OR sale_date > load_day) AS failing_rows,
       max(sale_date) AS max_date, (row_count - failing_rows) * 100 >= row_count * 95 AS passed
FROM (
    SELECT *, country IS NULL OR product IS NULL OR amount IS NULL OR boxes_shipped IS NULL AS has_null,
           amount < 0 OR boxes_shipped < 0 AS negative
    FROM dated_sales
)
GROUP BY source_file
