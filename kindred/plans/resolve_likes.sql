-- Distinct like events of feed posts with the post's author.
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
),
events AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS r FROM like_events) WHERE r = 1
)
SELECT e.event_id, e.viewer_id, e.post_id, e.liked_at, f.user_id AS author
FROM events e JOIN first_posts f ON f.post_id = e.post_id
WHERE e.viewer_id IS NOT NULL
