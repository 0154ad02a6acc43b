-- Each message read by a recorded micro-batch, with the batch's order.
WITH mb AS (SELECT DISTINCT ON (checkpoint_id, batch_id, "partition") * FROM micro_batches),
b AS (
  SELECT checkpoint_id, batch_id, max(trigger_time) AS trigger_time FROM mb
  GROUP BY checkpoint_id, batch_id),
s AS (
  SELECT *, row_number() OVER (ORDER BY trigger_time, checkpoint_id, batch_id) AS batch_seq FROM b)
SELECT m."partition", m."offset", s.checkpoint_id, s.batch_id, CAST(s.batch_seq AS BIGINT) AS batch_seq,
       s.trigger_time
FROM txn_messages m
JOIN mb ON m."partition" = mb."partition" AND m."offset" >= mb.start_offset AND m."offset" < mb.end_offset
JOIN s ON s.checkpoint_id = mb.checkpoint_id AND s.batch_id = mb.batch_id
