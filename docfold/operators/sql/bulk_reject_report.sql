-- Items of parsable bulk responses whose error is a non-empty JSON object.
WITH ok AS (SELECT response_id, body FROM bulk_responses WHERE body IS NOT NULL AND json_valid(body)),
items AS (
  SELECT ok.response_id, (i.key)::INTEGER AS position, i.value AS item
  FROM ok, json_each(ok.body, '$.items') i
)
SELECT response_id, position, item->>'$.index._id' AS film_id,
       TRY_CAST(item->>'$.index.status' AS INTEGER) AS status,
       item->>'$.index.error.type' AS error_type, item->>'$.index.error.reason' AS reason
FROM items
WHERE json_type(item, '$.index.error') = 'OBJECT' AND len(json_keys(item, '$.index.error')) > 0
