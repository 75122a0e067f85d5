-- Canonical documents of the films affected since 30 days before the saved cursors.
WITH affected AS (
WITH pm AS (SELECT max(high_water) - INTERVAL 30 DAY AS mark FROM sync_cursors WHERE source = 'person'),
gm AS (SELECT max(high_water) - INTERVAL 30 DAY AS mark FROM sync_cursors WHERE source = 'genre'),
fm AS (SELECT max(high_water) - INTERVAL 30 DAY AS mark FROM sync_cursors WHERE source = 'film_work'),
cp AS (SELECT p.id FROM person p, pm WHERE p.updated_at IS NOT NULL AND (pm.mark IS NULL OR p.updated_at > pm.mark)),
cg AS (SELECT g.id FROM genre g, gm WHERE g.updated_at IS NOT NULL AND (gm.mark IS NULL OR g.updated_at > gm.mark)),
flags AS (
  SELECT f.id,
         (f.updated_at IS NOT NULL AND (fm.mark IS NULL OR f.updated_at > fm.mark)) AS by_film,
         EXISTS (SELECT 1 FROM person_film_work l JOIN cp ON cp.id = l.person_id WHERE l.film_work_id = f.id) AS by_person,
         EXISTS (SELECT 1 FROM genre_film_work l JOIN cg ON cg.id = l.genre_id WHERE l.film_work_id = f.id) AS by_genre
  FROM film_work f, fm
)
SELECT id, by_film, by_person, by_genre FROM flags WHERE by_film OR by_person OR by_genre
), canon AS (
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
)
SELECT canon.* FROM canon WHERE id IN (SELECT id FROM affected)
