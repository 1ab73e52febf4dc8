-- Per landed round: pages, attempts, failures, usable pages, completeness, already loaded, last request.
WITH a AS (
  SELECT DISTINCT ON (fetch_id) *, coalesce((http_status = 200 AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END), false) AS usable FROM fetch_landing
)
SELECT round_id,
       arg_min(source, fetch_id) AS source,
       count(DISTINCT page_no) AS pages,
       count(DISTINCT fetch_id) AS attempts,
       count(*) FILTER (WHERE NOT usable) AS failed_attempts,
       count(DISTINCT page_no) FILTER (WHERE usable) AS usable_pages,
       count(DISTINCT page_no) FILTER (WHERE usable) = count(DISTINCT page_no) AS complete,
       round_id IN (SELECT snapshot_id FROM snapshot_docs) AS loaded,
       max(requested_at) AS last_requested_at
FROM a GROUP BY round_id
