-- Existing films reached from each changed person or genre.
WITH pm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'person'),
gm AS (SELECT max(high_water) AS mark FROM sync_cursors WHERE source = 'genre'),
cp AS (SELECT p.id FROM person p, pm WHERE p.updated_at IS NOT NULL AND (pm.mark IS NULL OR p.updated_at > pm.mark)),
cg AS (SELECT g.id FROM genre g, gm WHERE g.updated_at IS NOT NULL AND (gm.mark IS NULL OR g.updated_at > gm.mark))
SELECT 'person' AS source, cp.id,
       (SELECT count(DISTINCT l.film_work_id) FROM person_film_work l JOIN film_work f ON f.id = l.film_work_id
        WHERE l.person_id = cp.id) AS films
FROM cp
UNION ALL
SELECT 'genre', cg.id,
       (SELECT count(DISTINCT l.film_work_id) FROM genre_film_work l JOIN film_work f ON f.id = l.film_work_id
        WHERE l.genre_id = cg.id)
FROM cg
