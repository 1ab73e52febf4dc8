-- Snapshot rows of complete landed rounds not yet in the history: latest usable attempt per page.
WITH a AS (
  SELECT DISTINCT ON (fetch_id) *, coalesce((http_status = 200 AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END), false) AS usable FROM fetch_landing
  WHERE round_id NOT IN (SELECT snapshot_id FROM snapshot_docs)
),
r AS (
  SELECT round_id FROM a GROUP BY round_id
  HAVING count(DISTINCT page_no) = count(DISTINCT page_no) FILTER (WHERE usable)
),
c AS (
  SELECT *, row_number() OVER (PARTITION BY round_id, page_no ORDER BY requested_at DESC, fetch_id DESC) AS rn
  FROM a WHERE usable AND round_id IN (SELECT round_id FROM r)
)
SELECT round_id AS snapshot_id, page_no AS part_no, source,
       max(requested_at) OVER (PARTITION BY round_id) AS extracted_at, body AS payload
FROM c WHERE rn = 1
