-- First-load documents: films with a genre link; null elements for dangling links and null names.
WITH p AS (
  SELECT l.film_work_id AS film_id, l.role, pe.id AS pid, pe.full_name AS name
  FROM person_film_work l LEFT JOIN person pe ON pe.id = l.person_id
  WHERE l.role IN ('actor', 'writer', 'director')
), pa AS (
  SELECT film_id,
         list(DISTINCT {'id': pid, 'name': name}) FILTER (WHERE role = 'writer') AS writers,
         list(DISTINCT {'id': pid, 'name': name}) FILTER (WHERE role = 'actor') AS actors,
         list(DISTINCT {'v': name}) FILTER (WHERE role = 'writer') AS writers_names,
         list(DISTINCT {'v': name}) FILTER (WHERE role = 'actor') AS actors_names,
         list(DISTINCT {'v': name}) FILTER (WHERE role = 'director') AS director
  FROM p GROUP BY film_id
), ga AS (
  SELECT l.film_work_id AS film_id, list(DISTINCT {'v': ge.name}) AS genre
  FROM genre_film_work l LEFT JOIN genre ge ON ge.id = l.genre_id
  GROUP BY l.film_work_id
)
SELECT f.id, f.title, f.rating, f.description,
       COALESCE(pa.writers, []) AS writers, COALESCE(pa.actors, []) AS actors,
       list_transform(pa.writers_names, lambda x: x.v) AS writers_names,
       list_transform(pa.actors_names, lambda x: x.v) AS actors_names,
       list_transform(pa.director, lambda x: x.v) AS director,
       list_transform(ga.genre, lambda x: x.v) AS genre
FROM film_work f JOIN ga ON ga.film_id = f.id LEFT JOIN pa ON pa.film_id = f.id
