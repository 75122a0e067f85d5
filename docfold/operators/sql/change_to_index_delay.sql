-- Each saved film change with the earliest document version indexed from then on.
WITH c AS (
  SELECT DISTINCT change_seq, entity_id, updated_at FROM entity_changes
  WHERE source = 'film_work' AND updated_at IS NOT NULL AND lower(COALESCE(op, '')) <> 'delete'
), m AS (
  SELECT c.*, i.version, i.indexed_at,
         row_number() OVER (PARTITION BY change_seq ORDER BY i.indexed_at, i.version) AS rn
  FROM c LEFT JOIN movie_index i ON i.id = c.entity_id AND i.indexed_at >= c.updated_at
)
SELECT change_seq, entity_id AS film_id, updated_at, version, indexed_at,
       (epoch_us(indexed_at) - epoch_us(updated_at)) / 1000000.0 AS delay_seconds
FROM m WHERE rn = 1
