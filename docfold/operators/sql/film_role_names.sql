-- Distinct non-null names per film and document role; [] when none.
WITH p AS (
  SELECT l.film_work_id AS film_id, l.role, pe.full_name AS name
  FROM person_film_work l JOIN person pe ON pe.id = l.person_id
  WHERE pe.full_name IS NOT NULL
)
SELECT f.id AS film_id,
       COALESCE((SELECT list_sort(list(DISTINCT name)) FROM p WHERE p.film_id = f.id AND p.role = 'actor'), []) AS actors_names,
       COALESCE((SELECT list_sort(list(DISTINCT name)) FROM p WHERE p.film_id = f.id AND p.role = 'writer'), []) AS writers_names,
       COALESCE((SELECT list_sort(list(DISTINCT name)) FROM p WHERE p.film_id = f.id AND p.role = 'director'), []) AS director
FROM film_work f
