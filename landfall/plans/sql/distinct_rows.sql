-- Trips with whole-row repeats removed.
SELECT DISTINCT * FROM trips
