-- Non-empty payloads grouped byte for byte, keeping the first copy.
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       min("timestamp") AS msg_time, count(*) AS copies
FROM txn_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value
