-- Rows read per input table, repeats included.
SELECT 'trips' AS table_name, count(*) AS rows FROM trips
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'artist_search', count(*) FROM artist_search
UNION ALL SELECT 'album_pages', count(*) FROM album_pages
UNION ALL SELECT 'geocode_results', count(*) FROM geocode_results
UNION ALL SELECT 'weather_current', count(*) FROM weather_current
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
