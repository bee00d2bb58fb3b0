-- reads: overlapping_products
SELECT *, (row_number() OVER (PARTITION BY product_name ORDER BY similarity DESC, neighbour))::INT AS place
FROM (
    SELECT unnest([product_a, product_b]) AS product_name, unnest([product_b, product_a]) AS neighbour, similarity
    FROM overlapping_products
    WHERE similarity >= 0.6
)
QUALIFY place <= 5
