-- Verdicts of submissions validated as they stream in.
WITH s AS (SELECT DISTINCT submission_id, film_work_id, body FROM doc_submissions),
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
  SELECT s.submission_id, s.film_work_id,
         CASE WHEN k.submission_id IS NULL THEN 'unparsable'
              WHEN k.unknown_field THEN 'unknown_field'
              WHEN k.rating_type IS NULL OR k.rating_type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
              WHEN k.rating_type = 'VARCHAR' AND regexp_full_match(k.rating_text, '-?[0-9]+(\.[0-9]+)?') THEN NULL
              ELSE 'bad_rating' END AS reason
  FROM s LEFT JOIN k ON k.submission_id = s.submission_id
)
SELECT submission_id, film_work_id, reason IS NULL AS valid, reason FROM verdict
