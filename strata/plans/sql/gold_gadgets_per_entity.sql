-- Per hero: number of gadgets rows and their names in ascending child id.
WITH c AS (
  SELECT entity_id, count(*) AS n, string_agg(name, ', ' ORDER BY id) AS names
  FROM hero_gadgets GROUP BY entity_id
)
SELECT h.id, h.name, h.tier, h.category,
       CAST(coalesce(c.n, 0) AS BIGINT) AS gadget_count, c.names AS gadget_names
FROM heroes h LEFT JOIN c ON c.entity_id = h.id
