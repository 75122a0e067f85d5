-- Films whose latest bulk item (by sent_at, response_id, position) failed.
WITH ok AS (SELECT response_id, sent_at, body FROM bulk_responses WHERE body IS NOT NULL AND json_valid(body)),
items AS (
  SELECT ok.response_id, ok.sent_at, (i.key)::INTEGER AS position, i.value AS item
  FROM ok, json_each(ok.body, '$.items') i
), f AS (
  SELECT response_id, sent_at, position, item->>'$.index._id' AS film_id,
         (json_type(item, '$.index.error') = 'OBJECT' AND len(json_keys(item, '$.index.error')) > 0) AS failed,
         item->>'$.index.error.type' AS error_type
  FROM items
), last AS (
  SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY sent_at DESC, response_id DESC, position DESC) AS rn
  FROM f WHERE film_id IS NOT NULL
)
SELECT film_id, response_id, error_type FROM last WHERE rn = 1 AND failed
