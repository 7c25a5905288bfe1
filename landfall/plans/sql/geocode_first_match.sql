-- First candidate of the newest successful geocoding response per place.
WITH ok AS (
  SELECT * FROM geocode_results
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, country ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM ok) WHERE rn = 1
)
SELECT city, country, body->0->>'name' AS name, body->0->>'country' AS cand_country,
       body->0->>'state' AS state, CAST(body->0->>'lat' AS DOUBLE) AS lat, CAST(body->0->>'lon' AS DOUBLE) AS lon
FROM newest WHERE json_array_length(body) > 0
