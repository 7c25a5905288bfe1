-- Station usage report over every month of the trips table.
WITH t AS (SELECT DISTINCT * FROM trips),
s AS (
  SELECT station_id, rental_methods FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id
      ORDER BY last_reported DESC NULLS LAST, rental_methods ASC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM stations) WHERE rn = 1
)
SELECT CAST(t.starttime AS DATE) AS trip_date, t.start_station_name, t.usertype,
       coalesce(s.rental_methods, 'not_defined') AS rental_methods, count(*) AS trip_count
FROM t LEFT JOIN s ON CAST(t.start_station_id AS VARCHAR) = s.station_id
WHERE t.start_station_name IS NOT NULL AND t.usertype IS NOT NULL
GROUP BY ALL
