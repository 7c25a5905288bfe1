-- Unbroken spans of an artist's runs in which it carries a genre: a span starts where the run before lacks it.
WITH fm AS (
  SELECT request_id, run_id, json_extract(body, '$.artists.items[0]') AS a
  FROM artist_search
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND coalesce(json_array_length(body, '$.artists.items'), 0) > 0
),
m AS (
  SELECT request_id, run_id, a->>'id' AS id, a->>'name' AS name,
         CAST(a->'followers'->>'total' AS BIGINT) AS followers_total,
         CAST(a->>'popularity' AS INTEGER) AS popularity,
         CAST(a->'genres' AS VARCHAR[]) AS genres
  FROM fm
),
a AS (SELECT id, run_id, lag(run_id) OVER (PARTITION BY id ORDER BY run_id) AS before
      FROM (SELECT DISTINCT id, run_id FROM m WHERE id IS NOT NULL)),
g AS (SELECT DISTINCT id, run_id, genre FROM (SELECT id, run_id, unnest(genres) AS genre FROM m) WHERE genre IS NOT NULL),
s AS (
  SELECT g.*, CASE WHEN p.id IS NULL THEN 1 ELSE 0 END AS starts
  FROM g JOIN a USING (id, run_id) LEFT JOIN g p ON p.id = g.id AND p.genre = g.genre AND p.run_id = a.before
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY id, genre ORDER BY run_id) AS span FROM s)
SELECT id AS artist_id, genre, min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS runs,
       max(run_id) < (SELECT max(run_id) FROM a WHERE a.id = n.id) AS ended
FROM n GROUP BY id, genre, span
