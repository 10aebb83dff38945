-- Per viewer: feed posts not written by them and not liked, with the own and liked counts.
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
viewers AS (SELECT DISTINCT viewer_id FROM like_events WHERE viewer_id IS NOT NULL),
liked AS (SELECT DISTINCT viewer_id, post_id FROM like_events WHERE viewer_id IS NOT NULL AND post_id IS NOT NULL),
flags AS (
    SELECT v.viewer_id, f.post_id,
           f.user_id = v.viewer_id AS own,
           EXISTS (SELECT 1 FROM liked l WHERE l.viewer_id = v.viewer_id AND l.post_id = f.post_id) AS liked
    FROM viewers v CROSS JOIN first_posts f
)
SELECT viewer_id,
       CAST(sum(CASE WHEN NOT own AND NOT liked THEN 1 ELSE 0 END) AS BIGINT) AS n_candidates,
       CAST(sum(CASE WHEN liked THEN 1 ELSE 0 END) AS BIGINT) AS n_liked,
       CAST(sum(CASE WHEN own THEN 1 ELSE 0 END) AS BIGINT) AS n_own
FROM flags GROUP BY viewer_id
