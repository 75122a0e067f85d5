-- Changes received after a change with a later commit time, and by how much.
WITH d AS (SELECT DISTINCT change_seq, source, entity_id, updated_at, received_at
           FROM entity_changes WHERE updated_at IS NOT NULL),
a AS (
  SELECT d.*, (SELECT max(e.updated_at) FROM d e WHERE e.received_at < d.received_at) AS ahead FROM d
)
SELECT change_seq, source, entity_id, updated_at, received_at,
       (epoch_us(ahead) - epoch_us(updated_at)) / 1e6 AS behind_seconds
FROM a WHERE ahead > updated_at
