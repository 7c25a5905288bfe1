-- Latest snapshot per station.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id
    ORDER BY last_reported DESC NULLS LAST, rental_methods ASC NULLS LAST, name ASC NULLS LAST,
             short_name, latitude, longitude, region_id, capacity, num_bikes_available,
             num_docks_available, is_installed, is_renting) AS rn
  FROM stations) WHERE rn = 1
