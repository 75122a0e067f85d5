-- Film x person-link x genre-link rows of every film, as left joins (a multiset).
SELECT f.id AS fw_id, f.title, f.description, f.rating, pl.role, pe.id, pe.full_name, ge.name
FROM film_work f
LEFT JOIN person_film_work pl ON pl.film_work_id = f.id
LEFT JOIN person pe ON pe.id = pl.person_id
LEFT JOIN genre_film_work gl ON gl.film_work_id = f.id
LEFT JOIN genre ge ON ge.id = gl.genre_id
