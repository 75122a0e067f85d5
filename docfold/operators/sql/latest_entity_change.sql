-- Latest change per entity: greatest updated_at (nulls lowest), then greatest change_seq.
WITH d AS (SELECT DISTINCT change_seq, source, entity_id, op, updated_at FROM entity_changes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source, entity_id
                               ORDER BY updated_at DESC NULLS LAST, change_seq DESC) AS rn,
         count(*) OVER (PARTITION BY source, entity_id) AS changes
  FROM d
)
SELECT source, entity_id, op, updated_at, change_seq, changes FROM r WHERE rn = 1
