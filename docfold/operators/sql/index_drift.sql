-- Every id of the current index or the canonical rebuild: missing, orphan, differs or same.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM movie_index) WHERE rn = 1
), p AS (
  SELECT l.film_work_id AS film_id, l.role, pe.id AS pid, pe.full_name AS name
  FROM person_film_work l JOIN person pe ON pe.id = l.person_id WHERE l.role IN ('actor', 'writer', 'director')
), pa AS (
  SELECT film_id,
         list(DISTINCT {'id': pid, 'name': name}) FILTER (WHERE role = 'writer') AS writers,
         list(DISTINCT {'id': pid, 'name': name}) FILTER (WHERE role = 'actor') AS actors,
         list(DISTINCT name) FILTER (WHERE role = 'writer' AND name IS NOT NULL) AS writers_names,
         list(DISTINCT name) FILTER (WHERE role = 'actor' AND name IS NOT NULL) AS actors_names,
         list(DISTINCT name) FILTER (WHERE role = 'director' AND name IS NOT NULL) AS director
  FROM p GROUP BY film_id
), ga AS (
  SELECT l.film_work_id AS film_id, list(DISTINCT ge.name) AS genre
  FROM genre_film_work l JOIN genre ge ON ge.id = l.genre_id WHERE ge.name IS NOT NULL GROUP BY l.film_work_id
), reb AS (
  SELECT f.id, f.title, f.rating, f.description, pa.writers, pa.actors, pa.writers_names, pa.actors_names,
         pa.director, ga.genre
  FROM film_work f LEFT JOIN pa ON pa.film_id = f.id LEFT JOIN ga ON ga.film_id = f.id
), s AS (
  -- arrays as sets: sorted distinct elements, a null array as the empty set; null elements kept once
  SELECT id, title, rating, description,
         list_sort(list_distinct(COALESCE(writers, []))) || CASE WHEN len(list_filter(COALESCE(writers, []), lambda e: e IS NULL)) > 0 THEN [NULL] ELSE [] END AS writers,
         list_sort(list_distinct(COALESCE(actors, []))) || CASE WHEN len(list_filter(COALESCE(actors, []), lambda e: e IS NULL)) > 0 THEN [NULL] ELSE [] END AS actors,
         list_sort(list_distinct(COALESCE(writers_names, []))) || CASE WHEN len(list_filter(COALESCE(writers_names, []), lambda e: e IS NULL)) > 0 THEN [NULL] ELSE [] END AS writers_names,
         list_sort(list_distinct(COALESCE(actors_names, []))) || CASE WHEN len(list_filter(COALESCE(actors_names, []), lambda e: e IS NULL)) > 0 THEN [NULL] ELSE [] END AS actors_names,
         list_sort(list_distinct(COALESCE(director, []))) || CASE WHEN len(list_filter(COALESCE(director, []), lambda e: e IS NULL)) > 0 THEN [NULL] ELSE [] END AS director,
         list_sort(list_distinct(COALESCE(genre, []))) || CASE WHEN len(list_filter(COALESCE(genre, []), lambda e: e IS NULL)) > 0 THEN [NULL] ELSE [] END AS genre
  FROM cur
), r AS (
  SELECT id, title, rating, description,
         list_sort(COALESCE(writers, [])) AS writers, list_sort(COALESCE(actors, [])) AS actors,
         list_sort(COALESCE(writers_names, [])) AS writers_names, list_sort(COALESCE(actors_names, [])) AS actors_names,
         list_sort(COALESCE(director, [])) AS director, list_sort(COALESCE(genre, [])) AS genre
  FROM reb
)
SELECT COALESCE(s.id, r.id) AS id,
       CASE WHEN s.id IS NULL THEN 'missing' WHEN r.id IS NULL THEN 'orphan'
            WHEN s.title IS DISTINCT FROM r.title OR s.rating IS DISTINCT FROM r.rating
              OR s.description IS DISTINCT FROM r.description OR s.writers IS DISTINCT FROM r.writers
              OR s.actors IS DISTINCT FROM r.actors OR s.writers_names IS DISTINCT FROM r.writers_names
              OR s.actors_names IS DISTINCT FROM r.actors_names OR s.director IS DISTINCT FROM r.director
              OR s.genre IS DISTINCT FROM r.genre THEN 'differs'
            ELSE 'same' END AS status
FROM s FULL OUTER JOIN r ON s.id = r.id
