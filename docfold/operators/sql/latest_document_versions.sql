-- The current index: each id's row with the greatest version.
SELECT id, title, rating, description, writers, actors, writers_names, actors_names, director, genre,
       version, indexed_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM movie_index)
WHERE rn = 1
