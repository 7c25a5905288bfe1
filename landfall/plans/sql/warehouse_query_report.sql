WITH rides AS (SELECT DISTINCT * FROM trips)
SELECT start_station_id, end_station_id, count(*) AS trips, sum(tripduration)::DOUBLE / count(*) AS avg_duration
FROM rides
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
