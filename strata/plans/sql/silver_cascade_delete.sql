-- Heroes left after deleting every requested entity id.
SELECT id, name, tier, category, created_at, updated_at FROM heroes
WHERE id NOT IN (SELECT entity_id FROM hero_retirements)
