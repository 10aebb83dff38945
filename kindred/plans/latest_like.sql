-- Each viewer's seed: the feed post with the latest first like, ties to the larger id.
WITH lines AS (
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
),
likes AS (
    SELECT viewer_id, post_id, min(liked_at) AS liked_at
    FROM like_events
    WHERE viewer_id IS NOT NULL AND post_id IS NOT NULL
      AND post_id IN (SELECT post_id FROM feed WHERE post_id IS NOT NULL)
    GROUP BY viewer_id, post_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY liked_at DESC, post_id DESC) AS r FROM likes
)
SELECT viewer_id, post_id, liked_at FROM ranked WHERE r = 1
