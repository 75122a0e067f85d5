-- Saved film changes without a document version in the 30 days after, due before both tables' newest times less 31 days.
WITH c AS (
  SELECT DISTINCT change_seq, entity_id, updated_at FROM entity_changes
  WHERE source = 'film_work' AND updated_at IS NOT NULL AND lower(COALESCE(op, '')) <> 'delete'
), clock AS (
  SELECT CASE WHEN s IS NOT NULL AND i IS NOT NULL THEN least(s, i) - INTERVAL 31 DAY END AS now
  FROM (SELECT max(updated_at) AS s FROM c), (SELECT max(indexed_at) AS i FROM movie_index)
)
SELECT change_seq, entity_id AS film_id, updated_at, updated_at + INTERVAL 30 DAY AS due_at
FROM c, clock
WHERE updated_at + INTERVAL 30 DAY < clock.now AND NOT EXISTS (
  SELECT 1 FROM movie_index m WHERE m.id = c.entity_id
    AND m.indexed_at BETWEEN c.updated_at AND c.updated_at + INTERVAL 30 DAY)
