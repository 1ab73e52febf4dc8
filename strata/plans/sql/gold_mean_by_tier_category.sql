-- Mean children (4 decimals, half away from zero) per known (tier group, category group), each group labelled once.
WITH pc AS (SELECT entity_id, count(DISTINCT id) AS n FROM hero_powers GROUP BY entity_id),
gc AS (SELECT entity_id, count(DISTINCT id) AS n FROM hero_gadgets GROUP BY entity_id),
s AS (
  SELECT h.id, h.name, h.tier, h.category,
         CAST(coalesce(pc.n, 0) AS BIGINT) AS power_count,
         CAST(coalesce(gc.n, 0) AS BIGINT) AS gadget_count,
         CAST(coalesce(pc.n, 0) + coalesce(gc.n, 0) AS BIGINT) AS total_children
  FROM heroes h LEFT JOIN pc ON pc.entity_id = h.id LEFT JOIN gc ON gc.entity_id = h.id
)
SELECT min(tier) OVER (PARTITION BY lower(strip_accents(rtrim(tier, ' ')))) AS tier,
       min(category) OVER (PARTITION BY lower(strip_accents(rtrim(category, ' ')))) AS category,
       avg_children
FROM (
  SELECT min(tier) AS tier, min(category) AS category,
         ((sum(total_children) * 20000 + count(*)) // (2 * count(*))) / 10000.0 AS avg_children
  FROM s
  WHERE tier IS NOT NULL AND category IS NOT NULL
  GROUP BY lower(strip_accents(rtrim(tier, ' '))), lower(strip_accents(rtrim(category, ' ')))
)
