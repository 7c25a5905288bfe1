-- Successful observation bodies flattened to parent_child columns, arrays left out.
SELECT request_id,
  CAST(body->'coord'->>'lon' AS DOUBLE) AS coord_lon, CAST(body->'coord'->>'lat' AS DOUBLE) AS coord_lat,
  body->>'base' AS base,
  CAST(body->'main'->>'temp' AS DOUBLE) AS main_temp, CAST(body->'main'->>'feels_like' AS DOUBLE) AS main_feels_like,
  CAST(body->'main'->>'temp_min' AS DOUBLE) AS main_temp_min, CAST(body->'main'->>'temp_max' AS DOUBLE) AS main_temp_max,
  CAST(body->'main'->>'pressure' AS BIGINT) AS main_pressure, CAST(body->'main'->>'humidity' AS BIGINT) AS main_humidity,
  CAST(body->>'visibility' AS BIGINT) AS visibility,
  CAST(body->'wind'->>'speed' AS DOUBLE) AS wind_speed, CAST(body->'wind'->>'deg' AS BIGINT) AS wind_deg,
  CAST(body->'clouds'->>'all' AS BIGINT) AS clouds_all, CAST(body->>'dt' AS BIGINT) AS dt,
  body->'sys'->>'country' AS sys_country, CAST(body->'sys'->>'sunrise' AS BIGINT) AS sys_sunrise,
  CAST(body->'sys'->>'sunset' AS BIGINT) AS sys_sunset, CAST(body->>'timezone' AS BIGINT) AS timezone,
  CAST(body->>'id' AS BIGINT) AS id, body->>'name' AS name, CAST(body->>'cod' AS BIGINT) AS cod
FROM weather_current
WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
