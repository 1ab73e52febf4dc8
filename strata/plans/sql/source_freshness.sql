-- Per source: snapshots, extraction range, largest gap between extraction times, late-appended snapshots.
WITH m AS (SELECT DISTINCT source, snapshot_id, extracted_at FROM snapshot_docs),
t AS (SELECT DISTINCT source, extracted_at FROM m),
g AS (
  SELECT source, max(epoch(extracted_at) - epoch(prev)) AS gap FROM (
    SELECT source, extracted_at, lag(extracted_at) OVER (PARTITION BY source ORDER BY extracted_at) AS prev FROM t
  ) GROUP BY source
)
SELECT m.source,
       count(DISTINCT m.snapshot_id) AS snapshots,
       min(m.extracted_at) AS first_extracted_at,
       max(m.extracted_at) AS last_extracted_at,
       CAST(max(g.gap) AS BIGINT) AS max_gap_seconds,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM m o WHERE o.source = m.source AND o.snapshot_id < m.snapshot_id AND o.extracted_at > m.extracted_at
       )) AS late_snapshots
FROM m JOIN g ON g.source = m.source
GROUP BY m.source
