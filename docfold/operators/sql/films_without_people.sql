-- Films with no document-role link to an existing person, with their link count.
SELECT f.id, f.title, (SELECT count(*) FROM person_film_work l WHERE l.film_work_id = f.id) AS links
FROM film_work f
WHERE NOT EXISTS (SELECT 1 FROM person_film_work l JOIN person p ON p.id = l.person_id
                  WHERE l.film_work_id = f.id AND l.role IN ('actor', 'writer', 'director'))
