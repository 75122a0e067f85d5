-- Editing sessions per entity: a new session after a gap of 30 minutes or more.
WITH d AS (SELECT DISTINCT change_seq, source, entity_id, updated_at FROM entity_changes
           WHERE updated_at IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(updated_at) OVER w IS NULL
                   OR updated_at - lag(updated_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM d WINDOW w AS (PARTITION BY source, entity_id ORDER BY updated_at, change_seq)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY source, entity_id ORDER BY updated_at, change_seq) AS session_no FROM g
)
SELECT source, entity_id, min(updated_at) AS session_start, max(updated_at) AS session_end, count(*) AS changes
FROM s GROUP BY source, entity_id, session_no
