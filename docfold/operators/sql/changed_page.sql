-- The oldest 100 changed people and genres, ordered by (updated_at, id).
WITH m AS (SELECT source, high_water FROM sync_cursors),
rows AS (
  SELECT 'person' AS source, id, updated_at FROM person
  UNION ALL SELECT 'genre', id, updated_at FROM genre
), changed AS (
  SELECT r.source, r.id, r.updated_at,
         row_number() OVER (PARTITION BY r.source ORDER BY r.updated_at, r.id) AS rn
  FROM rows r LEFT JOIN m ON m.source = r.source
  WHERE r.updated_at IS NOT NULL AND (m.high_water IS NULL OR r.updated_at > m.high_water)
)
SELECT source, id, updated_at, rn::INTEGER AS rank FROM changed WHERE rn <= 100
