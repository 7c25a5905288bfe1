-- Lookup keys whose newest request did not end ok.
WITH outcomes AS (
  SELECT 'artist_search' AS source, run_id, query AS lookup_key, status, request_id, requested_at,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'corrupt'
         WHEN coalesce(json_array_length(body, '$.artists.items'), 0) = 0 THEN 'empty'
         ELSE 'ok' END AS outcome
  FROM artist_search
  UNION ALL
  SELECT 'album_pages', run_id, artist_id || '/' || CAST(page AS VARCHAR), status, request_id, requested_at,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'corrupt'
         WHEN coalesce(json_array_length(body, '$.items'), 0) = 0 THEN 'empty'
         ELSE 'ok' END
  FROM album_pages
  UNION ALL
  SELECT 'geocode_results', run_id, city || ', ' || country, status, request_id, requested_at,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'corrupt'
         WHEN coalesce(json_array_length(body), 0) = 0 THEN 'empty'
         ELSE 'ok' END
  FROM geocode_results
  UNION ALL
  SELECT 'weather_current', run_id, CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR), status, request_id, requested_at,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'corrupt'
         ELSE 'ok' END
  FROM weather_current
),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, lookup_key ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM outcomes) WHERE rn = 1
)
SELECT source, lookup_key, outcome, status, request_id FROM newest WHERE outcome <> 'ok'
