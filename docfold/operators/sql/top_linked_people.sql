-- The 20 people linked to the most distinct films.
WITH c AS (SELECT person_id, count(DISTINCT film_work_id) AS films FROM person_film_work
           WHERE person_id IS NOT NULL GROUP BY person_id),
r AS (SELECT *, row_number() OVER (ORDER BY films DESC, person_id) AS rank FROM c)
SELECT r.person_id, p.full_name, r.films, r.rank::INTEGER AS rank
FROM r LEFT JOIN person p ON p.id = r.person_id WHERE r.rank <= 20
