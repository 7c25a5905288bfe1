-- Sent, delivered and failed messages per publishing run and topic.
SELECT run_id, topic, count(*) AS sent, count(*) FILTER (WHERE error IS NULL) AS delivered,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed
FROM deliveries GROUP BY run_id, topic
