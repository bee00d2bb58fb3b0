SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_day,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
           THEN TRY_CAST(date AS DATE) END AS sale_date
FROM sales_data
