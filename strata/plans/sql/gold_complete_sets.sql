-- Heroes with exactly two powers, and with exactly two gadgets.
WITH pc AS (SELECT entity_id, count(DISTINCT id) AS n FROM hero_powers GROUP BY entity_id),
gc AS (SELECT entity_id, count(DISTINCT id) AS n FROM hero_gadgets GROUP BY entity_id),
s AS (
  SELECT h.id, h.name, h.tier, h.category,
         CAST(coalesce(pc.n, 0) AS BIGINT) AS power_count,
         CAST(coalesce(gc.n, 0) AS BIGINT) AS gadget_count,
         CAST(coalesce(pc.n, 0) + coalesce(gc.n, 0) AS BIGINT) AS total_children
  FROM heroes h LEFT JOIN pc ON pc.entity_id = h.id LEFT JOIN gc ON gc.entity_id = h.id
)
SELECT CAST(count(*) FILTER (WHERE power_count = 2) AS BIGINT) AS complete_powers,
       CAST(count(*) FILTER (WHERE gadget_count = 2) AS BIGINT) AS complete_gadgets
FROM s
