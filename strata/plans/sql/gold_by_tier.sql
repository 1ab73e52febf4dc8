-- Entities per tier group with the ladder position of the group label.
WITH g AS (
  SELECT coalesce(min(tier), 'Unknown') AS tier,
         count(*) AS entity_count,
         string_agg(name, ', ' ORDER BY lower(strip_accents(name)), name) AS members
  FROM heroes
  GROUP BY lower(strip_accents(rtrim(tier, ' ')))
)
SELECT tier, entity_count, members,
       CAST(coalesce(list_position(['common', 'rare', 'super rare', 'epic', 'mythic', 'legendary', 'ultra legendary', 'unknown'], lower(strip_accents(rtrim(tier, ' ')))), 0) AS INTEGER) AS tier_rank
FROM g
