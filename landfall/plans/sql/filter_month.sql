-- Trips of August 2016 as a half-open time range, repeats kept.
SELECT * FROM trips
WHERE starttime >= TIMESTAMP '2016-08-01 00:00:00' AND starttime < TIMESTAMP '2016-09-01 00:00:00'
