-- Every albums row as a message keyed by album id.
SELECT id AS "key", to_json(struct_pack(id := id, name := name, total_tracks := total_tracks,
       release_date := strftime(release_date, '%Y-%m-%d'), artist_id := artist_id)) AS value
FROM albums
