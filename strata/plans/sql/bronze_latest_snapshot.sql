-- All distinct pages of the snapshot with the latest extraction time, ties to the higher id.
WITH s AS (SELECT snapshot_id FROM snapshot_docs ORDER BY extracted_at DESC, snapshot_id DESC LIMIT 1)
SELECT DISTINCT snapshot_id, part_no, source, extracted_at, payload
FROM snapshot_docs WHERE snapshot_id = (SELECT snapshot_id FROM s)
