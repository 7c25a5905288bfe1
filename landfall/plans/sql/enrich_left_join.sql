-- Every trip row with the station id and rental methods of its latest start-station snapshot.
WITH s AS (
  SELECT station_id, rental_methods FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id
      ORDER BY last_reported DESC NULLS LAST, rental_methods ASC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM stations) WHERE rn = 1
)
SELECT t.*, s.station_id, s.rental_methods
FROM trips t LEFT JOIN s ON CAST(t.start_station_id AS VARCHAR) = s.station_id
