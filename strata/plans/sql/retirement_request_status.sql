-- Each retirement request: a repeat of an earlier one for the same entity, else delete or unknown id.
SELECT r.retirement_id, r.entity_id, r.requested_at,
       CASE WHEN row_number() OVER (PARTITION BY r.entity_id ORDER BY r.requested_at, r.retirement_id) > 1 THEN 'repeat'
            WHEN EXISTS (SELECT 1 FROM heroes h WHERE h.id = r.entity_id) THEN 'delete'
            ELSE 'unknown_id' END AS outcome
FROM hero_retirements r
