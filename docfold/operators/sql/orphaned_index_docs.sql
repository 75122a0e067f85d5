-- Current index documents whose film no longer exists.
WITH cur AS (SELECT id, version, indexed_at, title FROM
             (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM movie_index) WHERE rn = 1)
SELECT c.id, c.version, c.indexed_at, c.title FROM cur c
WHERE c.id NOT IN (SELECT id FROM film_work)
