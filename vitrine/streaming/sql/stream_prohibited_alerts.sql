-- reads: delivered_formulas, annex_substances
SELECT brand, name, ingredient, min(loaded_at) AS first_seen_at
FROM (SELECT *, unnest(items) AS ingredient FROM delivered_formulas)
WHERE ingredient IN (SELECT ingredient FROM annex_substances WHERE annex = 'II')
GROUP BY ALL
