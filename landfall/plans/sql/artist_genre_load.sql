-- Artists table after upserting the newest landed run's valid increment.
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
rows AS (
  SELECT run_id, id, name, genres[i + 1] AS genres, followers_total, popularity
  FROM (SELECT *, unnest(range(len(genres))) AS i FROM m WHERE len(genres) > 0)
  UNION ALL
  SELECT run_id, id, name, NULL, followers_total, popularity FROM m WHERE coalesce(len(genres), 0) = 0
),
d AS (SELECT DISTINCT * FROM rows),
kv AS (SELECT run_id, id, genres, count(*) AS versions FROM d GROUP BY ALL),
loadable AS (
  SELECT d.* FROM d JOIN kv USING (run_id, id, genres)
  WHERE kv.versions = 1 AND d.id IS NOT NULL AND d.genres IS NOT NULL
),
inc AS (SELECT * FROM loadable WHERE run_id = (SELECT max(run_id) FROM artist_search))
SELECT * FROM artists a
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.id = a.id AND inc.genres = a.genres)
UNION ALL
SELECT id, name, genres, followers_total, popularity FROM inc
