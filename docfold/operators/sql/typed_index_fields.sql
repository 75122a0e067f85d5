-- Raw title, 32-bit rating and genre array of every canonical document.
SELECT f.id, f.title AS title_raw, f.rating::FLOAT AS rating32,
       COALESCE((SELECT list_sort(list(DISTINCT g.name)) FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
                 WHERE l.film_work_id = f.id AND g.name IS NOT NULL), []) AS genre
FROM film_work f
