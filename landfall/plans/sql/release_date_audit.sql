-- Album items per release-date repair outcome.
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
st AS (SELECT item->>'release_date' AS raw, regexp_replace(item->>'release_date', '^\s+|\s+$', '', 'g') AS s FROM it),
nm AS (SELECT raw, s, CASE WHEN regexp_full_match(s, '[0-9]{4}') THEN s || '-01-01'
            WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') THEN s || '-01'
            WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN s END AS n FROM st),
oc AS (
  SELECT CASE WHEN raw IS NULL THEN 'null'
              WHEN n IS NULL THEN 'bad_shape'
              WHEN (CASE WHEN CAST(try_strptime(n, '%Y-%m-%d') AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
              AND NOT starts_with(n, '0000') THEN CAST(try_strptime(n, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'invalid_date'
              WHEN regexp_full_match(s, '[0-9]{4}') THEN 'year'
              WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') THEN 'month'
              ELSE 'day' END AS outcome
  FROM nm
)
SELECT outcome, count(*) AS items FROM oc GROUP BY outcome
