-- The index after upserting the latest valid submitted documents by body id.
WITH latest AS (
WITH s AS (SELECT DISTINCT submission_id, film_work_id, source, submitted_at, body FROM doc_submissions),
parsed AS (SELECT submission_id, body FROM s WHERE body IS NOT NULL AND json_valid(body)),
objects AS (SELECT submission_id, body FROM parsed WHERE json_type(body) = 'OBJECT'),
k AS (
  SELECT submission_id,
    len(list_filter(json_keys(body), lambda x: x NOT IN ('id', 'title', 'rating', 'description', 'writers', 'actors',
        'writers_names', 'actors_names', 'director', 'genre'))) > 0
    OR COALESCE(json_type(body, '$.actors') = 'ARRAY' AND len(list_filter(json_extract(body, '$.actors[*]'),
        lambda e: json_type(e) = 'OBJECT' AND len(list_filter(json_keys(e), lambda x: x NOT IN ('id', 'name'))) > 0)) > 0, false)
    OR COALESCE(json_type(body, '$.writers') = 'ARRAY' AND len(list_filter(json_extract(body, '$.writers[*]'),
        lambda e: json_type(e) = 'OBJECT' AND len(list_filter(json_keys(e), lambda x: x NOT IN ('id', 'name'))) > 0)) > 0, false)
      AS unknown_field,
    json_type(body, '$.rating') AS rating_type,
    body->>'$.rating' AS rating_text
  FROM objects
), verdict AS (
  SELECT s.submission_id, s.film_work_id, s.source, s.submitted_at, s.body,
         CASE WHEN k.submission_id IS NULL THEN 'unparsable'
              WHEN k.unknown_field THEN 'unknown_field'
              WHEN k.rating_type IS NULL OR k.rating_type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
              WHEN k.rating_type = 'VARCHAR' AND regexp_full_match(k.rating_text, '-?[0-9]+(\.[0-9]+)?') THEN NULL
              ELSE 'bad_rating' END AS reason
  FROM s LEFT JOIN k ON k.submission_id = s.submission_id
)
SELECT film_work_id, submission_id, submitted_at, source, body FROM (
  SELECT *, row_number() OVER (PARTITION BY film_work_id ORDER BY submitted_at DESC, submission_id DESC) AS rn
  FROM verdict WHERE reason IS NULL AND film_work_id IS NOT NULL)
WHERE rn = 1
), parsed AS (
  SELECT submitted_at, submission_id,
         body->>'$.id' AS id, body->>'$.title' AS title, TRY_CAST(body->>'$.rating' AS DOUBLE) AS rating,
         body->>'$.description' AS description,
         CASE json_type(body, '$.writers') WHEN 'ARRAY'
              THEN from_json(json_extract(body, '$.writers'), '[{"id": "VARCHAR", "name": "VARCHAR"}]') END AS writers,
         CASE json_type(body, '$.actors') WHEN 'ARRAY'
              THEN from_json(json_extract(body, '$.actors'), '[{"id": "VARCHAR", "name": "VARCHAR"}]') END AS actors,
         CASE json_type(body, '$.writers_names') WHEN 'ARRAY' THEN from_json(json_extract(body, '$.writers_names'), '["VARCHAR"]')
              WHEN 'VARCHAR' THEN [body->>'$.writers_names'] END AS writers_names,
         CASE json_type(body, '$.actors_names') WHEN 'ARRAY' THEN from_json(json_extract(body, '$.actors_names'), '["VARCHAR"]')
              WHEN 'VARCHAR' THEN [body->>'$.actors_names'] END AS actors_names,
         CASE json_type(body, '$.director') WHEN 'ARRAY' THEN from_json(json_extract(body, '$.director'), '["VARCHAR"]')
              WHEN 'VARCHAR' THEN [body->>'$.director'] END AS director,
         CASE json_type(body, '$.genre') WHEN 'ARRAY' THEN from_json(json_extract(body, '$.genre'), '["VARCHAR"]')
              WHEN 'VARCHAR' THEN [body->>'$.genre'] END AS genre
  FROM latest
), delta AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, submission_id DESC) AS rn
                 FROM parsed WHERE id IS NOT NULL) WHERE rn = 1
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM movie_index) WHERE rn = 1
)
SELECT id, title, rating, description, writers, actors, writers_names, actors_names, director, genre
FROM cur WHERE id NOT IN (SELECT id FROM delta)
UNION ALL
SELECT id, title, rating, description, writers, actors, writers_names, actors_names, director, genre FROM delta
