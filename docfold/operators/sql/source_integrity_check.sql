-- Catalogue defect counts, one row per check.
SELECT 'dangling_person_link' AS "check",
       (SELECT count(*) FROM person_film_work l WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.id = l.person_id)) AS "count"
UNION ALL SELECT 'dangling_film_link',
       (SELECT count(*) FROM person_film_work l WHERE NOT EXISTS (SELECT 1 FROM film_work f WHERE f.id = l.film_work_id))
     + (SELECT count(*) FROM genre_film_work l WHERE NOT EXISTS (SELECT 1 FROM film_work f WHERE f.id = l.film_work_id))
UNION ALL SELECT 'dangling_genre_link',
       (SELECT count(*) FROM genre_film_work l WHERE NOT EXISTS (SELECT 1 FROM genre g WHERE g.id = l.genre_id))
UNION ALL SELECT 'unknown_role',
       (SELECT count(*) FROM person_film_work WHERE role IS NULL OR role NOT IN ('actor', 'writer', 'director'))
UNION ALL SELECT 'repeated_person_link',
       (SELECT count(*) - count(DISTINCT (film_work_id, person_id, role)) FROM person_film_work)
UNION ALL SELECT 'repeated_genre_link',
       (SELECT count(*) - count(DISTINCT (film_work_id, genre_id)) FROM genre_film_work)
UNION ALL SELECT 'film_without_genre',
       (SELECT count(*) FROM film_work f WHERE NOT EXISTS (SELECT 1 FROM genre_film_work l WHERE l.film_work_id = f.id))
UNION ALL SELECT 'film_without_people',
       (SELECT count(*) FROM film_work f WHERE NOT EXISTS (SELECT 1 FROM person_film_work l WHERE l.film_work_id = f.id))
UNION ALL SELECT 'null_updated_at',
       (SELECT count(*) FROM film_work WHERE updated_at IS NULL) + (SELECT count(*) FROM person WHERE updated_at IS NULL)
     + (SELECT count(*) FROM genre WHERE updated_at IS NULL)
