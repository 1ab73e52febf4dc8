-- Heroes with no power and no gadget row.
SELECT id, name, tier, category FROM heroes h
WHERE NOT EXISTS (SELECT 1 FROM hero_powers p WHERE p.entity_id = h.id)
  AND NOT EXISTS (SELECT 1 FROM hero_gadgets g WHERE g.entity_id = h.id)
