-- Followers and popularity per artist and run (newest search of the run), with the change since the previous run.
WITH fm AS (
  SELECT request_id, run_id, requested_at, json_extract(body, '$.artists.items[0]') AS a
  FROM artist_search
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND coalesce(json_array_length(body, '$.artists.items'), 0) > 0
),
m AS (
  SELECT request_id, run_id, requested_at, a->>'id' AS artist_id,
         CAST(a->'followers'->>'total' AS BIGINT) AS followers_total,
         CAST(a->>'popularity' AS INTEGER) AS popularity
  FROM fm
),
per_run AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id, run_id ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM m WHERE artist_id IS NOT NULL) WHERE rn = 1
)
SELECT artist_id, run_id, followers_total, popularity,
       followers_total - lag(followers_total) OVER w AS followers_change,
       popularity - lag(popularity) OVER w AS popularity_change
FROM per_run WINDOW w AS (PARTITION BY artist_id ORDER BY run_id)
