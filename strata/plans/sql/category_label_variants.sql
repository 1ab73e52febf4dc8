-- Each raw category spelling with its group label, rows and number of spellings in the group.
WITH r AS (SELECT category, count(*) AS entity_count FROM heroes WHERE category IS NOT NULL GROUP BY category)
SELECT category AS raw_category,
       min(category) OVER (PARTITION BY lower(strip_accents(rtrim(category, ' ')))) AS label,
       entity_count,
       count(*) OVER (PARTITION BY lower(strip_accents(rtrim(category, ' ')))) AS variants
FROM r
