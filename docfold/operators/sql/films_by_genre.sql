-- Films linked to a genre changed after the genre mark.
WITH m AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'genre'),
changed AS (
  SELECT g.id FROM genre g, m
  WHERE g.updated_at IS NOT NULL AND (m.mark IS NULL OR g.updated_at > m.mark)
)
SELECT f.id, f.updated_at FROM film_work f
WHERE f.id IN (SELECT l.film_work_id FROM genre_film_work l JOIN changed c ON c.id = l.genre_id)
