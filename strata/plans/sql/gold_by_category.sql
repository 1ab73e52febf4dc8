-- Entities per category group (case, accent and trailing-space blind), NULL as its own 'Unknown' group.
SELECT coalesce(min(category), 'Unknown') AS category,
       count(*) AS entity_count,
       string_agg(name, ', ' ORDER BY lower(strip_accents(name)), name) AS members
FROM heroes
GROUP BY lower(strip_accents(rtrim(category, ' ')))
