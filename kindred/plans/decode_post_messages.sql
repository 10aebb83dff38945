-- Accepted topic messages as typed posts.
WITH msgs AS (
    SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM post_messages
),
decoded AS (
    SELECT partition, "offset", "timestamp", value,
           CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
                WHEN json_type(j, '$.tweet_id') IS NULL OR json_type(j, '$.tweet_id') NOT IN ('BIGINT', 'UBIGINT')
                     OR TRY_CAST(json_extract(j, '$.tweet_id') AS BIGINT) IS NULL THEN 'bad_id'
                WHEN json_type(j, '$.user_id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_user'
                WHEN json_type(j, '$.text') IS DISTINCT FROM 'VARCHAR' THEN 'bad_text'
           END AS reason,
           TRY_CAST(json_extract(j, '$.tweet_id') AS BIGINT) AS post_id,
           json_extract_string(j, '$.user_id') AS user_id,
           json_extract_string(j, '$.text') AS text
    FROM msgs
)
SELECT partition, "offset", post_id, user_id, text, "timestamp" AS msg_time FROM decoded WHERE reason IS NULL
