-- Per run: keys inserted, updated, unchanged and quarantined, and failed requests.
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
seq AS (
  SELECT l.*,
    lag(name) OVER w AS p_name, lag(followers_total) OVER w AS p_f, lag(popularity) OVER w AS p_p,
    row_number() OVER w > 1 AS seen
  FROM loadable l WINDOW w AS (PARTITION BY id, genres ORDER BY run_id)
),
cls AS (
  SELECT s.run_id,
    CASE WHEN NOT s.seen AND b.id IS NULL THEN 'inserted'
         WHEN s.seen AND s.name IS NOT DISTINCT FROM s.p_name
              AND s.followers_total IS NOT DISTINCT FROM s.p_f
              AND s.popularity IS NOT DISTINCT FROM s.p_p THEN 'unchanged'
         WHEN NOT s.seen AND s.name IS NOT DISTINCT FROM b.name
              AND s.followers_total IS NOT DISTINCT FROM b.followers_total
              AND s.popularity IS NOT DISTINCT FROM b.popularity THEN 'unchanged'
         ELSE 'updated' END AS kind
  FROM seq s LEFT JOIN artists b ON b.id = s.id AND b.genres = s.genres
),
q AS (
  SELECT run_id, count(*) AS quarantined FROM kv
  WHERE id IS NULL OR genres IS NULL OR versions > 1 GROUP BY run_id
),
f AS (
  SELECT run_id, count(*) FILTER (WHERE NOT coalesce(CASE WHEN status = 200 AND body IS NOT NULL
      AND json_valid(body) THEN coalesce(json_array_length(body, '$.artists.items'), 0) > 0 END, false))
      AS failed_requests
  FROM artist_search GROUP BY run_id
)
SELECT f.run_id,
  CAST(count(*) FILTER (WHERE kind = 'inserted') AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE kind = 'updated') AS BIGINT) AS updated,
  CAST(count(*) FILTER (WHERE kind = 'unchanged') AS BIGINT) AS unchanged,
  CAST(coalesce(any_value(q.quarantined), 0) AS BIGINT) AS quarantined,
  CAST(any_value(f.failed_requests) AS BIGINT) AS failed_requests
FROM f LEFT JOIN cls ON cls.run_id = f.run_id LEFT JOIN q ON q.run_id = f.run_id
GROUP BY f.run_id
