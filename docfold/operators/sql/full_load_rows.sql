-- Films inner-joined to genre links, then genres, person links and people.
SELECT f.id, f.title, f.description, f.rating, ge.name AS genre_name, pl.role,
       pe.id AS person_id, pe.full_name
FROM film_work f
JOIN genre_film_work gl ON gl.film_work_id = f.id
LEFT JOIN genre ge ON ge.id = gl.genre_id
LEFT JOIN person_film_work pl ON pl.film_work_id = f.id
LEFT JOIN person pe ON pe.id = pl.person_id
