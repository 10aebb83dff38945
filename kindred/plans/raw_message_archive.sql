-- Every raw topic message with its UTC date, nothing decoded or dropped.
SELECT partition, "offset", "timestamp" AS msg_time, CAST(timezone('UTC', "timestamp") AS DATE) AS msg_date, value
FROM post_messages
