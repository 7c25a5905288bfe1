WITH found AS (
  SELECT request_id, run_id, query, CAST(json_extract(body, '$.artists.items') AS JSON[]) AS items
  FROM artist_search
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND coalesce(json_array_length(body, '$.artists.items'), 0) > 0
),
judged AS (
  SELECT *, [regexp_replace(lower(i->>'name'), '^\s+|\s+$', '', 'g') IS NOT DISTINCT FROM
             regexp_replace(lower(query), '^\s+|\s+$', '', 'g') FOR i IN items] AS is_right
  FROM found
)
SELECT request_id, run_id, query, items[1]->>'id' AS loaded_id, items[1]->>'name' AS loaded_name,
       CASE WHEN list_position(is_right, true) > 0 THEN items[list_position(is_right, true)]->>'id' END AS right_id
FROM judged WHERE NOT is_right[1]
