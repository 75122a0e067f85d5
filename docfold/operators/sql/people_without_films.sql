-- People no link row references.
SELECT p.id, p.full_name FROM person p
WHERE NOT EXISTS (SELECT 1 FROM person_film_work l WHERE l.person_id = p.id)
