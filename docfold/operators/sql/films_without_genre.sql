-- Films with no genre link at all.
SELECT f.id, f.title FROM film_work f
WHERE NOT EXISTS (SELECT 1 FROM genre_film_work l WHERE l.film_work_id = f.id)
