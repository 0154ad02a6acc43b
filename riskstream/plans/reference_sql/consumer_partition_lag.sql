-- Lag of every group on every partition at the newest message time.
WITH a AS (SELECT max("timestamp") AS as_of FROM txn_messages),
ends AS (
  SELECT "partition", max("offset") + 1 AS end_offset FROM txn_messages, a
  WHERE "timestamp" <= a.as_of GROUP BY "partition"),
g AS (SELECT DISTINCT group_id FROM offset_commits),
c AS (
  SELECT group_id, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed,
         max(commit_time) AS last_commit
  FROM offset_commits, a WHERE commit_time <= a.as_of GROUP BY group_id, "partition")
SELECT g.group_id, ends."partition", ends.end_offset, c.committed, c.last_commit,
       ends.end_offset - coalesce(c.committed, 0) AS lag
FROM g CROSS JOIN ends
LEFT JOIN c ON c.group_id = g.group_id AND c."partition" = ends."partition"
