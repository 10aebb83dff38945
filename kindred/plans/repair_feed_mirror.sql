-- First accepted message of each post id that no valid feed line has.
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
),
lines AS (
    SELECT file_name, line_no, CASE WHEN json_valid(line) THEN line END AS j FROM feed_lines
),
feed AS (
    SELECT file_name, line_no,
           TRY_CAST(json_extract(j, '$.tweet_id') AS BIGINT) AS post_id,
           json_extract_string(j, '$.user_id') AS user_id
    FROM lines
    WHERE json_type(j) = 'OBJECT'
      AND json_type(j, '$.tweet_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.user_id') = 'VARCHAR'
      AND json_type(j, '$.text') = 'VARCHAR'
)
SELECT post_id, user_id, text
FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY "timestamp", partition, "offset") AS r
    FROM decoded WHERE reason IS NULL
)
WHERE r = 1 AND post_id NOT IN (SELECT post_id FROM feed WHERE post_id IS NOT NULL)
