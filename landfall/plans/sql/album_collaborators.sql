-- Credited artist ids never searched for or loaded, with the albums crediting them.
WITH pg AS (
  SELECT request_id, run_id, artist_id, page, body FROM album_pages
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
),
it AS (
  SELECT request_id, run_id, page, CAST(i AS INTEGER) AS item_pos, items[i + 1] AS item
  FROM (SELECT *, CAST(json_extract(body, '$.items') AS JSON[]) AS items FROM pg)
  , LATERAL (SELECT unnest(range(len(items))) AS i)
  WHERE len(items) > 0
),
cr AS (
  SELECT item->>'id' AS album_id, unnest(CAST(item->'artists' AS JSON[]))->>'id' AS artist_id FROM it
),
searched AS (
  SELECT unnest(CAST(json_extract(body, '$.artists.items') AS JSON[]))->>'id' AS artist_id
  FROM artist_search WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
),
known AS (SELECT id AS artist_id FROM artists UNION SELECT artist_id FROM searched)
SELECT artist_id, count(DISTINCT album_id) AS albums FROM cr
WHERE artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.artist_id = cr.artist_id)
GROUP BY artist_id
