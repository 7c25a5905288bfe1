-- One row per album item of every successful album page.
WITH pg AS (
  SELECT request_id, run_id, artist_id, page, body FROM album_pages
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
),
it AS (
  SELECT request_id, run_id, page, CAST(i AS INTEGER) AS item_pos, items[i + 1] AS item
  FROM (SELECT *, CAST(json_extract(body, '$.items') AS JSON[]) AS items FROM pg)
  , LATERAL (SELECT unnest(range(len(items))) AS i)
  WHERE len(items) > 0
)
SELECT request_id, item_pos, item->>'id' AS album_id, item->>'name' AS name,
       CAST(item->>'total_tracks' AS INTEGER) AS total_tracks,
       item->>'release_date' AS release_date_raw,
       CAST(json_array_length(item->'artists') AS INTEGER) AS n_artists
FROM it
