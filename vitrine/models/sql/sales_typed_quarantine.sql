-- reads: dated_sales
SELECT sales_person, country, product, sale_date,
       CASE WHEN abs(s.amount) < 1e10 THEN TRY_CAST(s.amount::VARCHAR AS DECIMAL(14, 2)) END AS amount,
       boxes_shipped, source_file,
       CASE WHEN country IS NULL OR product IS NULL OR date IS NULL OR s.amount IS NULL OR boxes_shipped IS NULL
                THEN 'missing_field'
            WHEN sale_date IS NULL THEN 'bad_date'
            WHEN sale_date > load_day THEN 'future_date'
            WHEN NOT (s.amount >= 0 AND s.amount < 1e10) THEN 'bad_amount'
            WHEN boxes_shipped < 0 THEN 'negative_boxes'
       END AS reject_reason
FROM dated_sales s
