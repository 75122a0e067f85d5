-- Each item of a parsable response with the greatest version indexed by the time it was sent.
WITH ok AS (SELECT response_id, sent_at, body FROM bulk_responses WHERE body IS NOT NULL AND json_valid(body)),
items AS (
  SELECT response_id, sent_at, (i.key)::INTEGER AS position, i.value->>'$.index._id' AS film_id,
         COALESCE(json_type(i.value, '$.index.error') = 'OBJECT' AND len(json_keys(i.value, '$.index.error')) > 0, false) AS rejected
  FROM ok, json_each(ok.body, '$.items') i
), m AS (
  SELECT items.*, v.version, v.indexed_at,
         row_number() OVER (PARTITION BY response_id, position ORDER BY v.version DESC NULLS LAST) AS rn
  FROM items LEFT JOIN movie_index v ON v.id = items.film_id AND v.indexed_at <= items.sent_at
)
SELECT response_id, position, film_id, rejected, version, indexed_at FROM m WHERE rn = 1
