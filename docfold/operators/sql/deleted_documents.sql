-- Indexed ids whose film's latest change (by time, nulls lowest, then number) deletes it.
WITH latest AS (
  SELECT entity_id, change_seq, updated_at, op,
         row_number() OVER (PARTITION BY entity_id ORDER BY updated_at DESC NULLS LAST, change_seq DESC) AS rn
  FROM entity_changes WHERE source = 'film_work'
)
SELECT entity_id AS id, change_seq, updated_at AS deleted_at
FROM latest WHERE rn = 1 AND lower(op) = 'delete' AND entity_id IN (SELECT id FROM movie_index)
