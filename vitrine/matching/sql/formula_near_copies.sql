-- reads: overlapping_products
FROM overlapping_products WHERE similarity >= 0.8
