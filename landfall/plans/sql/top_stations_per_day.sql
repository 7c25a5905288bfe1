-- Ten busiest start station names per day by distinct trips.
WITH c AS (
  SELECT CAST(starttime AS DATE) AS trip_date, start_station_name, count(*) AS trips
  FROM (SELECT DISTINCT * FROM trips) WHERE start_station_name IS NOT NULL
  GROUP BY ALL
)
SELECT trip_date, start_station_name, trips, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_date ORDER BY trips DESC, start_station_name) AS rank
  FROM c) WHERE rank <= 10
