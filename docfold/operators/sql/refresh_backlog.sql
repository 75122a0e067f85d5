-- Rows waiting for the next poll per source, their oldest and newest save time, and the lag behind the mark.
WITH src AS (SELECT * FROM (VALUES ('person'), ('genre'), ('film_work')) t(source)),
m AS (SELECT source, high_water FROM sync_cursors),
rows AS (
  SELECT 'person' AS source, updated_at FROM person
  UNION ALL SELECT 'genre', updated_at FROM genre
  UNION ALL SELECT 'film_work', updated_at FROM film_work
), pending AS (
  SELECT s.source, m.high_water AS mark, r.updated_at
  FROM src s LEFT JOIN m ON m.source = s.source
  LEFT JOIN rows r ON r.source = s.source AND r.updated_at IS NOT NULL
       AND (m.high_water IS NULL OR r.updated_at > m.high_water)
)
SELECT source, mark, count(updated_at) AS pending_rows, min(updated_at) AS oldest_pending,
       max(updated_at) AS newest_pending, date_diff('second', mark, max(updated_at)) AS lag_seconds
FROM pending GROUP BY source, mark
