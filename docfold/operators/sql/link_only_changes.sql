-- Films with links created after the film mark, while neither the film nor its people changed.
WITH fm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'film_work'),
pm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'person'),
cp AS (SELECT p.id FROM person p, pm WHERE p.updated_at IS NOT NULL AND (pm.mark IS NULL OR p.updated_at > pm.mark)),
links AS (
  SELECT film_work_id, created_at FROM person_film_work
  UNION ALL SELECT film_work_id, created_at FROM genre_film_work
)
SELECT f.id, count(*) AS new_links
FROM film_work f JOIN links l ON l.film_work_id = f.id, fm
WHERE fm.mark IS NOT NULL AND l.created_at > fm.mark
  AND (f.updated_at IS NULL OR f.updated_at <= fm.mark)
  AND f.id NOT IN (SELECT pl.film_work_id FROM person_film_work pl JOIN cp ON cp.id = pl.person_id
                   WHERE pl.film_work_id IS NOT NULL)
GROUP BY f.id
