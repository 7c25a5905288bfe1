-- Distinct artists per genre among first candidates (exact count; the query estimates).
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
SELECT genre, count(DISTINCT id) AS artists FROM (SELECT id, unnest(genres) AS genre FROM m)
WHERE genre IS NOT NULL GROUP BY genre
