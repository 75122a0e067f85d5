-- Link rows pointing to a film, person or genre that does not exist (null counts as missing).
SELECT 'person_film_work' AS link_table, l.id AS link_id, 'film' AS missing, l.film_work_id AS ref_id
FROM person_film_work l WHERE NOT EXISTS (SELECT 1 FROM film_work f WHERE f.id = l.film_work_id)
UNION ALL
SELECT 'person_film_work', l.id, 'person', l.person_id
FROM person_film_work l WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.id = l.person_id)
UNION ALL
SELECT 'genre_film_work', l.id, 'film', l.film_work_id
FROM genre_film_work l WHERE NOT EXISTS (SELECT 1 FROM film_work f WHERE f.id = l.film_work_id)
UNION ALL
SELECT 'genre_film_work', l.id, 'genre', l.genre_id
FROM genre_film_work l WHERE NOT EXISTS (SELECT 1 FROM genre g WHERE g.id = l.genre_id)
