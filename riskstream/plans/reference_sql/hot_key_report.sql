-- The ten busiest message keys, ties by key bytes.
WITH k AS (SELECT key, count(*) AS messages FROM txn_messages WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key) AS INTEGER) AS rank,
       decode(key) AS key, messages, messages / (SELECT count(*) FROM txn_messages) AS share
FROM k ORDER BY messages DESC, key LIMIT 10
