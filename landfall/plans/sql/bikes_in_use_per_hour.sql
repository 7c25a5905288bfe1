WITH rides AS (SELECT DISTINCT * FROM trips WHERE stoptime > starttime),
parts AS (  -- each trip's share of each hour
  SELECT h AS hour, greatest(starttime, h) AS a, least(stoptime, h + INTERVAL 1 HOUR) AS b
  FROM rides, LATERAL (SELECT unnest(generate_series(date_trunc('hour', starttime), stoptime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h)
),
turns AS (
  SELECT hour, t, sum(change) AS change
  FROM (SELECT hour, a AS t, 1 AS change FROM parts UNION ALL SELECT hour, b, -1 FROM parts) GROUP BY ALL
),
levels AS (SELECT hour, sum(change) OVER (PARTITION BY hour ORDER BY t) AS level FROM turns)
SELECT hour, peak::BIGINT AS peak, average
FROM (SELECT hour, max(level) AS peak FROM levels GROUP BY hour)
JOIN (SELECT hour, sum(epoch_us(b) - epoch_us(a)) / 3600e6 AS average FROM parts GROUP BY hour) USING (hour)
