-- Per partition: volume, share and the hottest key's weight.
WITH k AS (SELECT "partition", key, count(*) AS n FROM txn_messages WHERE key IS NOT NULL GROUP BY ALL),
ks AS (SELECT "partition", sum(n) AS keyed, count(*) AS distinct_keys, max(n) AS top FROM k GROUP BY ALL),
t AS (SELECT "partition", count(*) AS messages FROM txn_messages GROUP BY ALL)
SELECT t."partition", t.messages, t.messages / (SELECT count(*) FROM txn_messages) AS share,
       CAST(coalesce(ks.keyed, 0) AS BIGINT) AS keyed,
       CAST(coalesce(ks.distinct_keys, 0) AS BIGINT) AS distinct_keys,
       CAST(coalesce(ks.top, 0) AS BIGINT) AS top_key_messages,
       coalesce(ks.top, 0) / t.messages AS top_key_share
FROM t LEFT JOIN ks USING ("partition")
