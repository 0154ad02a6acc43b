-- Total lag of group 'risk-scorer' at the newest message time.
WITH a AS (SELECT max("timestamp") AS as_of FROM txn_messages),
ends AS (
  SELECT "partition", max("offset") + 1 AS end_offset FROM txn_messages, a
  WHERE "timestamp" <= a.as_of GROUP BY "partition"),
c AS (
  SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed
  FROM offset_commits, a
  WHERE group_id = 'risk-scorer' AND commit_time <= a.as_of GROUP BY "partition")
SELECT 'risk-scorer' AS group_id, (SELECT as_of FROM a) AS as_of,
       CAST(count(*) AS BIGINT) AS partitions,
       CAST(sum(end_offset - coalesce(committed, 0)) AS BIGINT) AS lag
FROM ends LEFT JOIN c USING ("partition")
