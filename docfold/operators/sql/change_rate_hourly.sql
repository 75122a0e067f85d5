-- Distinct changes and entities per source and commit hour.
WITH d AS (SELECT DISTINCT change_seq, source, entity_id, updated_at FROM entity_changes
           WHERE updated_at IS NOT NULL)
SELECT source, date_trunc('hour', updated_at) AS window_start, count(*) AS changes,
       count(DISTINCT entity_id) AS entities
FROM d GROUP BY source, date_trunc('hour', updated_at)
