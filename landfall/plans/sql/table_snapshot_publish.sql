-- Every artists row as a message keyed by artist id.
SELECT id AS "key", to_json(struct_pack(id := id, name := name, genres := genres,
       followers_total := followers_total, popularity := popularity)) AS value
FROM artists
