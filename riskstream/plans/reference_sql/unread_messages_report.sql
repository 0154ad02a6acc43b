-- Messages no recorded batch read: skipped, or backlog past the high-water mark.
WITH mb AS (SELECT DISTINCT ON (checkpoint_id, batch_id, "partition") * FROM micro_batches),
hw AS (SELECT "partition", max(end_offset) AS hw FROM mb GROUP BY ALL),
unread AS (
  SELECT m.* FROM txn_messages m
  WHERE NOT EXISTS (SELECT 1 FROM mb WHERE mb."partition" = m."partition"
                    AND m."offset" >= mb.start_offset AND m."offset" < mb.end_offset))
SELECT u."partition",
       CASE WHEN hw.hw IS NULL OR u."offset" >= hw.hw THEN 'BACKLOG' ELSE 'SKIPPED' END AS reason,
       count(*) AS messages, min(u."timestamp") AS first_msg_time, max(u."timestamp") AS last_msg_time
FROM unread u LEFT JOIN hw USING ("partition")
GROUP BY ALL
