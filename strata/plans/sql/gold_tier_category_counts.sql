-- Entity counts per (tier group, category group); each group labelled once by its smallest spelling.
SELECT min(tier) OVER (PARTITION BY lower(strip_accents(rtrim(tier, ' ')))) AS tier,
       min(category) OVER (PARTITION BY lower(strip_accents(rtrim(category, ' ')))) AS category,
       entity_count
FROM (
  SELECT min(tier) AS tier, min(category) AS category, count(*) AS entity_count
  FROM heroes GROUP BY lower(strip_accents(rtrim(tier, ' '))), lower(strip_accents(rtrim(category, ' ')))
)
