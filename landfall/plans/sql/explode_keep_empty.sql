-- One row per genre (0-based position) of each first candidate; none gives one null row.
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
)
SELECT request_id, id AS artist_id, CAST(i AS INTEGER) AS pos, genres[i + 1] AS genre
FROM (SELECT *, unnest(range(len(genres))) AS i FROM m WHERE len(genres) > 0)
UNION ALL
SELECT request_id, id, NULL, NULL FROM m WHERE coalesce(len(genres), 0) = 0
