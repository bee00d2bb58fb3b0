-- reads: valid_sales
SELECT sale_date, country, product, sales_person,
       md5('10:' || sale_date) AS date_key,
       md5(length(country) || ':' || country) AS country_key,
       md5(length(product) || ':' || product) AS product_key,
       md5(coalesce(length(sales_person) || ':' || sales_person, '-')) AS sales_person_key,
       count(*) AS sale_count, sum(boxes_shipped)::BIGINT AS boxes, sum(amount)::DECIMAL(24, 2) AS revenue
FROM valid_sales
GROUP BY sale_date, country, product, sales_person
