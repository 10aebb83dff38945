-- Each author's feed posts numbered in post id order.
WITH lines AS (
    SELECT file_name, line_no, CASE WHEN json_valid(line) THEN line END AS j FROM feed_lines
),
feed AS (
    SELECT file_name, line_no,
           TRY_CAST(json_extract(j, '$.tweet_id') AS BIGINT) AS post_id,
           json_extract_string(j, '$.user_id') AS user_id,
           json_extract_string(j, '$.text') AS text
    FROM lines
    WHERE json_type(j) = 'OBJECT'
      AND json_type(j, '$.tweet_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.user_id') = 'VARCHAR'
      AND json_type(j, '$.text') = 'VARCHAR'
),
first_posts AS (
    SELECT post_id, user_id, text FROM (
        SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY file_name, line_no) AS r FROM feed
    ) WHERE r = 1
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY post_id) AS INTEGER) AS position, post_id, text
FROM first_posts
