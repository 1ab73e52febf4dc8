-- One-row dashboard: table sizes, distinct loose dimensions, latest extraction.
SELECT (SELECT count(*) FROM heroes) AS total_entities,
       (SELECT count(*) FROM hero_powers) AS total_powers,
       (SELECT count(*) FROM hero_gadgets) AS total_gadgets,
       (SELECT count(DISTINCT lower(strip_accents(rtrim(category, ' ')))) FROM heroes) AS total_categories,
       (SELECT count(DISTINCT lower(strip_accents(rtrim(tier, ' ')))) FROM heroes) AS total_tiers,
       (SELECT max(extracted_at) FROM snapshot_docs) AS last_update
