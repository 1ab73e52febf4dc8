-- Child rows whose entity_id is not a hero id.
SELECT 'power' AS kind, id, entity_id, name FROM hero_powers p
WHERE NOT EXISTS (SELECT 1 FROM heroes h WHERE h.id = p.entity_id)
UNION ALL
SELECT 'gadget' AS kind, id, entity_id, name FROM hero_gadgets g
WHERE NOT EXISTS (SELECT 1 FROM heroes h WHERE h.id = g.entity_id)
