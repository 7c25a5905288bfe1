WITH ok AS (
  SELECT request_id, run_id, body FROM weather_current
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
),
v AS (
  SELECT request_id, run_id,
    body->>'name' AS city_name,
    body->'sys'->>'country' AS country_code,
    json_extract_string(body, '$.coord.lon') AS lon_t,
    json_extract_string(body, '$.coord.lat') AS lat_t,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(body->>'dt' AS BIGINT)) AS dt,
    coalesce(array_to_string(list_transform(CAST(body->'weather' AS JSON[]), lambda x: x->>'main'), ', '), '') AS weather_desc,
    json_extract_string(body, '$.main.temp') AS temp_t,
    json_extract_string(body, '$.main.feels_like') AS feels_t,
    json_extract_string(body, '$.main.temp_min') AS min_t,
    json_extract_string(body, '$.main.temp_max') AS max_t,
    json_extract_string(body, '$.main.humidity') AS hum_t,
    json_extract_string(body, '$.wind.speed') AS wind_t
  FROM ok
),
chk AS (
  SELECT *,
    list_filter([
      CASE WHEN length(country_code) > 2 THEN 'country_code' END,
      CASE WHEN lon_t IS NOT NULL AND TRY_CAST(lon_t AS DECIMAL(8,4)) IS NULL THEN 'lon' END,
      CASE WHEN lat_t IS NOT NULL AND TRY_CAST(lat_t AS DECIMAL(8,4)) IS NULL THEN 'lat' END,
      CASE WHEN temp_t IS NOT NULL AND TRY_CAST(temp_t AS DECIMAL(5,2)) IS NULL THEN 'temp' END,
      CASE WHEN feels_t IS NOT NULL AND TRY_CAST(feels_t AS DECIMAL(5,2)) IS NULL THEN 'temp_feels_like' END,
      CASE WHEN min_t IS NOT NULL AND TRY_CAST(min_t AS DECIMAL(5,2)) IS NULL THEN 'temp_min' END,
      CASE WHEN max_t IS NOT NULL AND TRY_CAST(max_t AS DECIMAL(5,2)) IS NULL THEN 'temp_max' END,
      CASE WHEN hum_t IS NOT NULL AND TRY_CAST(hum_t AS INTEGER) IS NULL THEN 'humidity' END,
      CASE WHEN wind_t IS NOT NULL AND TRY_CAST(wind_t AS DECIMAL(4,2)) IS NULL THEN 'wind_speed' END
    ], lambda x: x IS NOT NULL) AS failing
  FROM v
),
typed AS (
  SELECT request_id, run_id, city_name, country_code,
    CAST(lon_t AS DECIMAL(8,4)) AS lon, CAST(lat_t AS DECIMAL(8,4)) AS lat, dt, weather_desc,
    CAST(temp_t AS DECIMAL(5,2)) AS temp, CAST(feels_t AS DECIMAL(5,2)) AS temp_feels_like,
    CAST(min_t AS DECIMAL(5,2)) AS temp_min, CAST(max_t AS DECIMAL(5,2)) AS temp_max,
    CAST(hum_t AS INTEGER) AS humidity, CAST(wind_t AS DECIMAL(4,2)) AS wind_speed
  FROM chk WHERE len(failing) = 0
),
d AS (SELECT DISTINCT run_id, city_name, country_code, lon, lat, dt, weather_desc, temp, temp_feels_like, temp_min, temp_max, humidity, wind_speed FROM typed),
kv AS (SELECT run_id, country_code, lon, lat, dt, count(*) AS versions FROM d GROUP BY ALL),
inc AS (
  SELECT d.* FROM d JOIN kv USING (run_id, country_code, lon, lat, dt)
  WHERE kv.versions = 1 AND d.country_code IS NOT NULL AND d.lon IS NOT NULL AND d.lat IS NOT NULL AND d.dt IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, lon, lat, dt ORDER BY run_id DESC) AS rn FROM inc)
  WHERE rn = 1
),
final AS (
  SELECT country_code, lon, lat, dt, temp FROM (SELECT * FROM weather_data w
WHERE NOT EXISTS (SELECT 1 FROM latest i WHERE i.country_code = w.country_code AND i.lon = w.lon AND i.lat = w.lat AND i.dt = w.dt)
UNION ALL SELECT city_name, country_code, lon, lat, dt, weather_desc, temp, temp_feels_like, temp_min, temp_max, humidity, wind_speed FROM latest)
  WHERE temp IS NOT NULL
),
spans AS (SELECT country_code, lon, lat, min(dt) AS first, max(dt) AS last FROM final GROUP BY ALL),
hours AS (
  SELECT country_code, lon, lat,
         unnest(generate_series(date_trunc('hour', first + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND), last, INTERVAL 1 HOUR)) AS hour
  FROM spans
),
around AS (
  SELECT h.*, a.dt AS before, a.temp::DOUBLE AS t0, b.dt AS after, b.temp::DOUBLE AS t1
  FROM hours h
  ASOF JOIN final a ON h.country_code = a.country_code AND h.lon = a.lon AND h.lat = a.lat AND h.hour >= a.dt
  ASOF JOIN final b ON h.country_code = b.country_code AND h.lon = b.lon AND h.lat = b.lat AND h.hour <= b.dt
)
SELECT country_code, lon, lat, hour,
       CASE WHEN before = after THEN t0
            ELSE t0 + (t1 - t0) * (epoch_us(hour) - epoch_us(before)) / (epoch_us(after) - epoch_us(before)) END AS temp,
       (epoch_us(after) - epoch_us(before)) / 1e6 AS gap_seconds
FROM around
