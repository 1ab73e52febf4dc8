-- Loosely equal names held by two or more heroes.
SELECT min(name) AS name, count(*) AS entity_count, list_sort(list(id)) AS ids
FROM heroes GROUP BY lower(strip_accents(rtrim(name, ' '))) HAVING count(*) >= 2
