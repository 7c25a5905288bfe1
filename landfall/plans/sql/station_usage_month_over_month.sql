-- Trips per month, start station name and user type, with the calendar month before.
WITH t AS (SELECT DISTINCT * FROM trips),
s AS (
  SELECT station_id, rental_methods FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id
      ORDER BY last_reported DESC NULLS LAST, rental_methods ASC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM stations) WHERE rn = 1
),
r AS (
  SELECT CAST(t.starttime AS DATE) AS trip_date, t.start_station_name, t.usertype,
         coalesce(s.rental_methods, 'not_defined') AS rental_methods, count(*) AS trip_count
  FROM t LEFT JOIN s ON CAST(t.start_station_id AS VARCHAR) = s.station_id
  WHERE t.start_station_name IS NOT NULL AND t.usertype IS NOT NULL
  GROUP BY ALL
),
m AS (
  SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, start_station_name, usertype,
         CAST(sum(trip_count) AS BIGINT) AS trips
  FROM r GROUP BY ALL
)
SELECT a.month, a.start_station_name, a.usertype, a.trips, b.trips AS trips_month_before
FROM m a LEFT JOIN m b
  ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
 AND b.start_station_name = a.start_station_name AND b.usertype = a.usertype
