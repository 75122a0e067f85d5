-- Failed bulk items, films and responses per error type.
WITH ok AS (SELECT response_id, body FROM bulk_responses WHERE body IS NOT NULL AND json_valid(body)),
items AS (SELECT ok.response_id, i.value AS item FROM ok, json_each(ok.body, '$.items') i),
rej AS (
  SELECT response_id, item->>'$.index._id' AS film_id, item->>'$.index.error.type' AS error_type
  FROM items WHERE json_type(item, '$.index.error') = 'OBJECT' AND len(json_keys(item, '$.index.error')) > 0
)
SELECT error_type, count(*) AS items, count(DISTINCT film_id) AS films, count(DISTINCT response_id) AS responses
FROM rej GROUP BY error_type
