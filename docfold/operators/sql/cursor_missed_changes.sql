-- Changes committed at or before the saved mark but received after it was saved.
WITH d AS (SELECT DISTINCT change_seq, source, entity_id, updated_at, received_at FROM entity_changes)
SELECT d.change_seq, d.source, d.entity_id, d.updated_at, d.received_at
FROM d JOIN sync_cursors c ON c.source = d.source
WHERE d.source IN ('person', 'genre', 'film_work') AND c.high_water IS NOT NULL
  AND d.updated_at IS NOT NULL AND d.updated_at <= c.high_water AND d.received_at > c.saved_at
