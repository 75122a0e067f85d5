-- Canonical documents: every film; dangling links and null names dropped; arrays never null.
WITH p AS (
  SELECT l.film_work_id AS film_id, l.role, pe.id AS pid, pe.full_name AS name
  FROM person_film_work l JOIN person pe ON pe.id = l.person_id
  WHERE l.role IN ('actor', 'writer', 'director')
), pa AS (
  SELECT film_id,
         list(DISTINCT {'id': pid, 'name': name}) FILTER (WHERE role = 'writer') AS writers,
         list(DISTINCT {'id': pid, 'name': name}) FILTER (WHERE role = 'actor') AS actors,
         list(DISTINCT name) FILTER (WHERE role = 'writer' AND name IS NOT NULL) AS writers_names,
         list(DISTINCT name) FILTER (WHERE role = 'actor' AND name IS NOT NULL) AS actors_names,
         list(DISTINCT name) FILTER (WHERE role = 'director' AND name IS NOT NULL) AS director
  FROM p GROUP BY film_id
), ga AS (
  SELECT l.film_work_id AS film_id, list(DISTINCT ge.name) AS genre
  FROM genre_film_work l JOIN genre ge ON ge.id = l.genre_id
  WHERE ge.name IS NOT NULL GROUP BY l.film_work_id
)
SELECT f.id, f.title, f.rating, f.description,
       COALESCE(pa.writers, []) AS writers, COALESCE(pa.actors, []) AS actors,
       COALESCE(pa.writers_names, []) AS writers_names, COALESCE(pa.actors_names, []) AS actors_names,
       COALESCE(pa.director, []) AS director, COALESCE(ga.genre, []) AS genre
FROM film_work f LEFT JOIN pa ON pa.film_id = f.id LEFT JOIN ga ON ga.film_id = f.id
