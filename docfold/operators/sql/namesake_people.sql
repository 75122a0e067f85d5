-- Exact full names held by two or more person ids.
SELECT full_name, count(DISTINCT id) AS people, list_sort(list(DISTINCT id)) AS person_ids
FROM person WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(DISTINCT id) >= 2
