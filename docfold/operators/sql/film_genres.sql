-- Sorted distinct genre names of films with a named, existing genre.
SELECT f.id AS film_id, list_sort(list(DISTINCT ge.name)) AS genre
FROM film_work f JOIN genre_film_work l ON l.film_work_id = f.id JOIN genre ge ON ge.id = l.genre_id
WHERE ge.name IS NOT NULL
GROUP BY f.id
