-- Albums table after upserting the newest landed album run (first pages only).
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
al AS (
  SELECT run_id, page, item->>'id' AS id, item->>'name' AS name,
         CAST(item->>'total_tracks' AS INTEGER) AS total_tracks,
         regexp_replace(item->>'release_date', '^\s+|\s+$', '', 'g') AS s,
         CAST(item->'artists' AS JSON[]) AS artists
  FROM it
),
norm AS (SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{4}') THEN s || '-01-01'
            WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') THEN s || '-01'
            WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN s END AS n FROM al),
rows AS (
  SELECT run_id, page, id, name, total_tracks, CASE WHEN CAST(try_strptime(n, '%Y-%m-%d') AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
              AND NOT starts_with(n, '0000') THEN CAST(try_strptime(n, '%Y-%m-%d') AS DATE) END AS release_date, artists[j + 1]->>'id' AS artist_id
  FROM (SELECT *, unnest(range(len(artists))) AS j FROM norm WHERE len(artists) > 0)
  UNION ALL
  SELECT run_id, page, id, name, total_tracks, CASE WHEN CAST(try_strptime(n, '%Y-%m-%d') AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
              AND NOT starts_with(n, '0000') THEN CAST(try_strptime(n, '%Y-%m-%d') AS DATE) END, NULL FROM norm WHERE coalesce(len(artists), 0) = 0
),
d AS (SELECT DISTINCT run_id, id, name, total_tracks, release_date, artist_id FROM rows WHERE page < 1),
kv AS (SELECT run_id, id, artist_id, count(*) AS versions FROM d GROUP BY ALL),
loadable AS (
  SELECT d.* FROM d JOIN kv USING (run_id, id, artist_id)
  WHERE kv.versions = 1 AND d.id IS NOT NULL AND d.artist_id IS NOT NULL
),
inc AS (SELECT * FROM loadable WHERE run_id = (SELECT max(run_id) FROM album_pages))
SELECT * FROM albums a
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.id = a.id AND inc.artist_id = a.artist_id)
UNION ALL
SELECT id, name, total_tracks, release_date, artist_id FROM inc
