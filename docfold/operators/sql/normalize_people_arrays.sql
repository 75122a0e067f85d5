-- People arrays of the first-load documents as id/name objects, [] when the film has no such link.
WITH p AS (
  SELECT l.film_work_id AS film_id, l.role, pe.id AS pid, pe.full_name AS name
  FROM person_film_work l LEFT JOIN person pe ON pe.id = l.person_id
  WHERE l.role IN ('actor', 'writer')
), pa AS (
  SELECT film_id,
         list(DISTINCT {'id': pid, 'name': name}) FILTER (WHERE role = 'actor') AS actors,
         list(DISTINCT {'id': pid, 'name': name}) FILTER (WHERE role = 'writer') AS writers
  FROM p GROUP BY film_id
)
SELECT f.id, COALESCE(pa.actors, []) AS actors, COALESCE(pa.writers, []) AS writers
FROM film_work f LEFT JOIN pa ON pa.film_id = f.id
WHERE EXISTS (SELECT 1 FROM genre_film_work g WHERE g.film_work_id = f.id)
