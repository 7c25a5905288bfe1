-- Departures, arrivals and running balance per station and day.
WITH t AS (SELECT DISTINCT * FROM trips),
m AS (
  SELECT start_station_id AS station_id, CAST(starttime AS DATE) AS day, 1 AS d, 0 AS a FROM t
  UNION ALL SELECT end_station_id, CAST(stoptime AS DATE), 0, 1 FROM t
),
g AS (SELECT station_id, day, sum(d) AS departures, sum(a) AS arrivals FROM m WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT station_id, day, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
       CAST((SELECT sum(b.arrivals - b.departures) FROM g b WHERE b.station_id = g.station_id AND b.day <= g.day) AS BIGINT) AS balance
FROM g
