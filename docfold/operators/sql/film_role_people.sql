-- Distinct (id, name) actors and writers per film; [] when none.
WITH p AS (
  SELECT l.film_work_id AS film_id, l.role, pe.id, pe.full_name AS name
  FROM person_film_work l JOIN person pe ON pe.id = l.person_id
)
SELECT f.id AS film_id,
       COALESCE((SELECT list(DISTINCT {'id': p.id, 'name': p.name}) FROM p WHERE p.film_id = f.id AND p.role = 'actor'), []) AS actors,
       COALESCE((SELECT list(DISTINCT {'id': p.id, 'name': p.name}) FROM p WHERE p.film_id = f.id AND p.role = 'writer'), []) AS writers
FROM film_work f
