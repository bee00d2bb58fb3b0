-- reads: unified_products_mart
SELECT *, list_filter(
    list_transform(string_split(ingredients_list, ','), lambda item: lower(trim(item, E' \t\n\x0b\f\r'))),
    lambda item: item <> ''
) AS items
FROM unified_products_mart
