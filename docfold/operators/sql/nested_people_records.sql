-- One row per actor or writer of the canonical documents, positions in id order.
WITH p AS (
  SELECT DISTINCT l.film_work_id AS film_id, CASE l.role WHEN 'actor' THEN 'actors' ELSE 'writers' END AS path,
         pe.id AS person_id, pe.full_name AS name
  FROM person_film_work l JOIN person pe ON pe.id = l.person_id
  JOIN film_work f ON f.id = l.film_work_id
  WHERE l.role IN ('actor', 'writer')
)
SELECT film_id, path, (row_number() OVER (PARTITION BY film_id, path ORDER BY person_id) - 1)::INTEGER AS position,
       person_id, name
FROM p
