-- Per partition: messages beyond the latest recorded batch's end offset.
WITH mb AS (SELECT DISTINCT ON (checkpoint_id, batch_id, "partition") * FROM micro_batches),
b AS (SELECT checkpoint_id, batch_id, max(trigger_time) AS t FROM mb GROUP BY ALL),
latest AS (SELECT checkpoint_id, batch_id FROM b ORDER BY t DESC, checkpoint_id DESC, batch_id DESC LIMIT 1),
consumed AS (
  SELECT mb."partition", max(end_offset) AS consumed_offset FROM mb JOIN latest USING (checkpoint_id, batch_id)
  GROUP BY mb."partition")
SELECT m."partition", max(m."offset") + 1 AS end_offset, c.consumed_offset,
       CAST(sum(CASE WHEN c.consumed_offset IS NULL OR m."offset" >= c.consumed_offset THEN 1 ELSE 0 END) AS BIGINT) AS unread
FROM txn_messages m LEFT JOIN consumed c USING ("partition")
GROUP BY m."partition", c.consumed_offset
