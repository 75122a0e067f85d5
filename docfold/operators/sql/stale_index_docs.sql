-- Indexed films whose catalogue row was saved after the current version was indexed.
WITH cur AS (SELECT id, version, indexed_at FROM
             (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM movie_index) WHERE rn = 1)
SELECT c.id, c.version, c.indexed_at, f.updated_at
FROM cur c JOIN film_work f ON f.id = c.id
WHERE f.updated_at IS NOT NULL AND f.updated_at > c.indexed_at
