-- Films linked (any role) to a person changed after the person mark.
WITH m AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'person'),
changed AS (
  SELECT p.id FROM person p, m
  WHERE p.updated_at IS NOT NULL AND (m.mark IS NULL OR p.updated_at > m.mark)
)
SELECT f.id, f.updated_at FROM film_work f
WHERE f.id IN (SELECT l.film_work_id FROM person_film_work l JOIN changed c ON c.id = l.person_id)
