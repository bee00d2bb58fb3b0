-- reads: dated_sales
SELECT * REPLACE (TRY_CAST(amount::VARCHAR AS DECIMAL(14, 2)) AS amount), date_trunc('month', sale_date)::DATE AS month
FROM dated_sales
WHERE country IS NOT NULL AND product IS NOT NULL AND amount >= 0 AND amount < 1e10 AND boxes_shipped >= 0
  AND sale_date <= load_day
