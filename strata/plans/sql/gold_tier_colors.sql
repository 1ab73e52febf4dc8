-- Chart colour per tier group by exact label match, grey otherwise.
WITH g AS (
  SELECT coalesce(min(tier), 'Unknown') AS tier, count(*) AS entity_count
  FROM heroes GROUP BY lower(strip_accents(rtrim(tier, ' ')))
)
SELECT tier, entity_count,
       CASE tier WHEN 'Common' THEN '#A0A0A0' WHEN 'Rare' THEN '#00CC44'
                 WHEN 'Super Rare' THEN '#0080FF' WHEN 'Epic' THEN '#800080'
                 WHEN 'Mythic' THEN '#FF00FF' WHEN 'Legendary' THEN '#FFD700'
                 WHEN 'Ultra Legendary' THEN '#FF4500' ELSE '#808080' END AS color
FROM g
