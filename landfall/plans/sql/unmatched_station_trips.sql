-- Trip start station ids unknown to the station feed.
SELECT start_station_id, count(*) AS trips, count(DISTINCT start_station_name) AS names
FROM (SELECT DISTINCT * FROM trips) t
WHERE start_station_id IS NOT NULL
  AND CAST(start_station_id AS VARCHAR) NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY 1
