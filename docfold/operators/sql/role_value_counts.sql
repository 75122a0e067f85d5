-- Every stored role value with link and film counts.
SELECT role, count(*) AS links, count(DISTINCT film_work_id) AS films,
       COALESCE(role IN ('actor', 'writer', 'director'), false) AS used
FROM person_film_work GROUP BY role
