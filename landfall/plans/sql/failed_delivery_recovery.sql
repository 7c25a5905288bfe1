-- Failed message keys per run and the first later run that delivered all of theirs.
WITH g AS (
  SELECT topic, run_id, msg_key, count(*) FILTER (error IS NOT NULL) AS failed
  FROM deliveries WHERE msg_key IS NOT NULL GROUP BY ALL
)
SELECT topic, run_id, msg_key, failed,
       (SELECT min(l.run_id) FROM g l
        WHERE l.topic = g.topic AND l.msg_key = g.msg_key AND l.run_id > g.run_id AND l.failed = 0) AS recovered_run
FROM g WHERE failed > 0
