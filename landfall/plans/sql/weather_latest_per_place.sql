-- Newest stored observation per place.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, lon, lat ORDER BY dt DESC) AS rn FROM weather_data)
WHERE rn = 1
