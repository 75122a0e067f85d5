-- Exact titles held by two or more films.
SELECT title, count(DISTINCT id) AS films, list_sort(list(DISTINCT id)) AS film_ids
FROM film_work WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT id) >= 2
