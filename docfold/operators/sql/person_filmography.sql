-- Films per person and document role, for links whose person and film exist.
SELECT l.person_id, l.role, p.full_name, count(DISTINCT l.film_work_id) AS films,
       list_sort(list(DISTINCT l.film_work_id)) AS film_ids
FROM person_film_work l JOIN person p ON p.id = l.person_id JOIN film_work f ON f.id = l.film_work_id
WHERE l.role IN ('actor', 'writer', 'director')
GROUP BY l.person_id, l.role, p.full_name
