-- Count and 2-decimal percentage (half away from zero) of all heroes per known category group.
WITH t AS (SELECT count(*) AS total FROM heroes)
SELECT min(category) AS category, count(*) AS count,
       ((count(*) * 20000 + max(t.total)) // (2 * max(t.total))) / 100.0 AS percentage
FROM heroes, t
WHERE category IS NOT NULL
GROUP BY lower(strip_accents(rtrim(category, ' ')))
