-- Outcome and candidate count of every landed artist search.
SELECT request_id,
  CASE WHEN status <> 200 THEN 'http_error'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'corrupt'
       WHEN coalesce(json_array_length(body, '$.artists.items'), 0) = 0 THEN 'empty'
       ELSE 'ok' END AS outcome,
  CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
       THEN CAST(coalesce(json_array_length(body, '$.artists.items'), 0) AS INTEGER) END AS n_items
FROM artist_search
