-- The dashboard row plus average powers and gadgets per hero (2 decimals).
WITH s AS (
  SELECT (SELECT count(*) FROM heroes) AS total_entities,
         (SELECT count(*) FROM hero_powers) AS total_powers,
         (SELECT count(*) FROM hero_gadgets) AS total_gadgets,
         (SELECT count(DISTINCT lower(strip_accents(rtrim(category, ' ')))) FROM heroes) AS total_categories,
         (SELECT count(DISTINCT lower(strip_accents(rtrim(tier, ' ')))) FROM heroes) AS total_tiers,
         (SELECT max(extracted_at) FROM snapshot_docs) AS last_update
)
SELECT *,
       CASE WHEN total_entities > 0 THEN ((total_powers * 200 + total_entities) // (2 * total_entities)) / 100.0 END AS avg_powers,
       CASE WHEN total_entities > 0 THEN ((total_gadgets * 200 + total_entities) // (2 * total_entities)) / 100.0 END AS avg_gadgets
FROM s
