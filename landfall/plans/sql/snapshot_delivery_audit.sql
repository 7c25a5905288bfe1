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
since AS (
  SELECT id, genres, min(run_id) AS run_id FROM (
    SELECT id, genres, -1 AS run_id FROM artists UNION ALL SELECT id, genres, run_id FROM loadable) GROUP BY ALL
),
expected AS (
  SELECT p.run_id, id AS artist_id, count(*) AS expected
  FROM (SELECT DISTINCT run_id FROM deliveries) p JOIN since ON since.run_id <= p.run_id GROUP BY ALL
),
delivered AS (
  SELECT run_id, msg_key AS artist_id, count(*) FILTER (error IS NULL) AS delivered
  FROM deliveries WHERE msg_key IS NOT NULL GROUP BY ALL
)
SELECT run_id, artist_id, coalesce(expected, 0) AS expected, coalesce(delivered, 0) AS delivered
FROM expected FULL JOIN delivered USING (run_id, artist_id)
WHERE coalesce(expected, 0) <> coalesce(delivered, 0)
