-- Each distinct raw release date, padded to a full date and parsed with the range guard.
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
raw AS (SELECT DISTINCT item->>'release_date' AS raw FROM it WHERE item->>'release_date' IS NOT NULL),
st AS (SELECT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s FROM raw),
nm AS (SELECT raw, CASE WHEN regexp_full_match(s, '[0-9]{4}') THEN s || '-01-01'
            WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') THEN s || '-01'
            WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN s END AS n FROM st)
SELECT raw, n AS normalized, CASE WHEN CAST(try_strptime(n, '%Y-%m-%d') AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
              AND NOT starts_with(n, '0000') THEN CAST(try_strptime(n, '%Y-%m-%d') AS DATE) END AS release_date FROM nm
