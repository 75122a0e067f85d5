-- Link groups stored two or more times, nulls compared equal.
SELECT 'person_film_work' AS link_table, film_work_id, person_id AS other_id, role,
       count(*) AS copies, list_sort(list(id)) AS link_ids
FROM person_film_work GROUP BY film_work_id, person_id, role HAVING count(*) >= 2
UNION ALL
SELECT 'genre_film_work', film_work_id, genre_id, NULL, count(*), list_sort(list(id))
FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) >= 2
