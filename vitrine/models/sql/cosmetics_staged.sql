SELECT label, brand, name, price, rank,
       regexp_replace(translate(ingredients, '[]''*.', ''), ',[[:space:]]+', ',', 'g') AS ingredients_list,
       combination, dry, normal, oily, sensitive
FROM cosmetics_products
WHERE strpos(ingredients_list, ',') > 1
