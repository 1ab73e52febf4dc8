-- Payload texts stored under more than one distinct page, with their first page and spread.
WITH p AS (SELECT DISTINCT ON (snapshot_id, part_no) * FROM snapshot_docs)
SELECT arg_min(snapshot_id, (extracted_at, snapshot_id, part_no)) AS first_snapshot_id,
       arg_min(part_no, (extracted_at, snapshot_id, part_no)) AS first_part_no,
       count(*) AS copies, count(DISTINCT source) AS sources, max(extracted_at) AS last_extracted_at
FROM p GROUP BY payload HAVING count(*) > 1
