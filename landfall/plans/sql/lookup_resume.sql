-- Every lookup key of every run after asking again for those without a good answer. A key asked again
-- gets its newest good answer of any run, or none (status 404).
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
good AS (SELECT * FROM outcomes WHERE outcome IN ('ok', 'empty')),
own AS (SELECT source, run_id, lookup_key, arg_max(outcome, (requested_at, request_id)) AS outcome FROM good GROUP BY ALL),
any_run AS (SELECT source, lookup_key, arg_max(outcome, (requested_at, request_id)) AS outcome FROM good GROUP BY ALL)
SELECT k.source, k.run_id, k.lookup_key, own.outcome IS NULL AS requested,
       coalesce(own.outcome, any_run.outcome, 'http_error') AS outcome
FROM (SELECT DISTINCT source, run_id, lookup_key FROM outcomes) k
LEFT JOIN own USING (source, run_id, lookup_key)
LEFT JOIN any_run USING (source, lookup_key)
