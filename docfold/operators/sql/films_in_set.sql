-- Film rows of the affected films.
WITH pm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'person'),
gm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'genre'),
fm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'film_work'),
cp AS (SELECT p.id FROM person p, pm WHERE p.updated_at IS NOT NULL AND (pm.mark IS NULL OR p.updated_at > pm.mark)),
cg AS (SELECT g.id FROM genre g, gm WHERE g.updated_at IS NOT NULL AND (gm.mark IS NULL OR g.updated_at > gm.mark))
SELECT f.id, f.title, f.description, f.rating, f.updated_at FROM film_work f, fm
WHERE (f.updated_at IS NOT NULL AND (fm.mark IS NULL OR f.updated_at > fm.mark))
   OR f.id IN (SELECT l.film_work_id FROM person_film_work l JOIN cp ON cp.id = l.person_id)
   OR f.id IN (SELECT l.film_work_id FROM genre_film_work l JOIN cg ON cg.id = l.genre_id)
