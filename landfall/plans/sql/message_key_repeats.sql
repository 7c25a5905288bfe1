-- Artist ids carried by more than one snapshot row.
SELECT id AS "key", count(*) AS messages FROM artists GROUP BY id HAVING count(*) > 1
