-- Departures of submitted fields from the declared mapping; array indexes are taken out of the paths.
WITH objects AS (
  SELECT DISTINCT submission_id, source, submitted_at, body FROM doc_submissions
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), nodes AS (
  SELECT o.submission_id, o.source, o.submitted_at, replace(regexp_replace(t.fullkey, '\[[0-9]+\]', '', 'g'), '"', '')[3:] AS field,
         CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                     WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL ELSE 'number' END AS json_type
  FROM objects o, json_tree(o.body) t WHERE t.fullkey <> '$'
), fields AS (
  SELECT submission_id, source, submitted_at, field, list_distinct(list(json_type)) AS types,
         CASE WHEN field = 'rating' THEN 'number' WHEN field IN ('actors', 'writers') THEN 'object'
              WHEN field IN ('id', 'title', 'description', 'writers_names', 'actors_names', 'director', 'genre',
                             'actors.id', 'actors.name', 'writers.id', 'writers.name') THEN 'string' END AS declared
  FROM nodes WHERE regexp_full_match(field, '((actors|writers)\.)?[^.]+')
  GROUP BY ALL
), departures AS (
  SELECT submission_id, source, submitted_at, field, declared,
         unnest(CASE WHEN len(types) = 0 AND declared IS NULL THEN [NULL] ELSE types END) AS json_type
  FROM fields
)
SELECT source, field, json_type, CASE WHEN declared IS NULL THEN 'undeclared' ELSE 'changed_type' END AS problem,
       count(DISTINCT submission_id) AS submissions, min(submitted_at) AS first_seen
FROM departures WHERE declared IS NULL OR json_type <> declared
GROUP BY ALL
