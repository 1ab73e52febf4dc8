-- Count, 2-decimal percentage of all heroes and ladder rank per known tier group.
WITH t AS (SELECT count(*) AS total FROM heroes),
g AS (
  SELECT min(tier) AS tier, count(*) AS count,
         ((count(*) * 20000 + max(t.total)) // (2 * max(t.total))) / 100.0 AS percentage
  FROM heroes, t
  WHERE tier IS NOT NULL
  GROUP BY lower(strip_accents(rtrim(tier, ' ')))
)
SELECT tier, count, percentage,
       CAST(coalesce(list_position(['common', 'rare', 'super rare', 'epic', 'mythic', 'legendary', 'ultra legendary'], lower(strip_accents(rtrim(tier, ' ')))), 0) AS INTEGER) AS tier_rank
FROM g
