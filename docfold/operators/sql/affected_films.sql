-- Films to rebuild with how each is reached: its own change, a changed person or a changed genre.
WITH pm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'person'),
gm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'genre'),
fm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'film_work'),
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
