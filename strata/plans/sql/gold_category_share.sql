-- Pie share (1 decimal, half away from zero) per category group, the NULL group included.
WITH t AS (SELECT count(*) AS total FROM heroes)
SELECT coalesce(min(category), 'Unknown') AS category, count(*) AS entity_count,
       ((count(*) * 2000 + max(t.total)) // (2 * max(t.total))) / 10.0 AS share_pct
FROM heroes, t
GROUP BY lower(strip_accents(rtrim(category, ' ')))
