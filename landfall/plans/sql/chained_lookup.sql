-- Weather requests tied to the geocoded places whose first candidate gave their coordinates.
WITH places AS (
  SELECT DISTINCT city, country, CAST(body->0->>'lat' AS DOUBLE) AS lat, CAST(body->0->>'lon' AS DOUBLE) AS lon
  FROM geocode_results
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND json_array_length(body) > 0
)
SELECT w.request_id, p.city, p.country
FROM weather_current w JOIN places p ON w.lat = p.lat AND w.lon = p.lon
