-- Entity rows saved strictly after their source's cursor (a missing or null mark admits all).
WITH m AS (SELECT source, high_water FROM sync_cursors),
rows AS (
  SELECT 'person' AS source, id, updated_at FROM person
  UNION ALL SELECT 'genre', id, updated_at FROM genre
  UNION ALL SELECT 'film_work', id, updated_at FROM film_work
)
SELECT r.source, r.id, r.updated_at
FROM rows r LEFT JOIN m ON m.source = r.source
WHERE r.updated_at IS NOT NULL AND (m.high_water IS NULL OR r.updated_at > m.high_water)
