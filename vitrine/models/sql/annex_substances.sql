SELECT *, lower(trim(translate(inci_name, '[]''*.', ''), E' \t\n\x0b\f\r')) AS ingredient
FROM ingredient_annexes
WHERE ingredient <> ''
