SELECT brand, name, loaded_at, list_distinct(list_transform(
    string_split(translate(ingredients, '[]''*.', ''), ','),
    lambda item: nullif(lower(trim(item, E' \t\n\x0b\f\r')), '')
)) AS items
FROM cosmetics_products
WHERE brand IS NOT NULL AND name IS NOT NULL
