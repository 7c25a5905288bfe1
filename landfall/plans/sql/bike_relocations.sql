-- Moves of bikes between trips: the next trip starts elsewhere than the last one ended.
WITH p AS (
  SELECT bikeid, end_station_id AS f,
         lead(start_station_id) OVER (PARTITION BY bikeid ORDER BY starttime, stoptime,
           start_station_id NULLS FIRST, end_station_id NULLS FIRST) AS t
  FROM (SELECT DISTINCT * FROM trips) WHERE bikeid IS NOT NULL
)
SELECT f AS from_station_id, t AS to_station_id, count(*) AS moves, count(DISTINCT bikeid) AS bikes
FROM p WHERE f <> t GROUP BY ALL
