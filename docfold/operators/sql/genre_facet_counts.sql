-- Films per genre name over existing films and named, existing genres.
SELECT g.name AS genre, count(DISTINCT f.id) AS documents
FROM film_work f JOIN genre_film_work l ON l.film_work_id = f.id JOIN genre g ON g.id = l.genre_id
WHERE g.name IS NOT NULL GROUP BY g.name
