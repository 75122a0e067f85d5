-- New high-water mark per polled source from the rows changed since the old one.
WITH src AS (SELECT * FROM (VALUES ('person'), ('genre'), ('film_work')) t(source)),
m AS (SELECT source, high_water FROM sync_cursors),
rows AS (
  SELECT 'person' AS source, updated_at FROM person
  UNION ALL SELECT 'genre', updated_at FROM genre
  UNION ALL SELECT 'film_work', updated_at FROM film_work
)
SELECT s.source, m.high_water AS old_mark,
       (SELECT count(*) FROM rows r WHERE r.source = s.source AND r.updated_at IS NOT NULL
          AND (m.high_water IS NULL OR r.updated_at > m.high_water)) AS changed_rows,
       COALESCE(greatest(m.high_water, (SELECT max(r.updated_at) FROM rows r WHERE r.source = s.source
          AND (m.high_water IS NULL OR r.updated_at > m.high_water))), m.high_water,
          (SELECT max(r.updated_at) FROM rows r WHERE r.source = s.source)) AS high_water
FROM src s LEFT JOIN m ON m.source = s.source
