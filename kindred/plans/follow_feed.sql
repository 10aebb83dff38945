-- Each feed post once, from its first valid line by (file_name, line_no).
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
ranked AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY file_name, line_no) AS r FROM feed)
SELECT post_id, user_id, text, file_name, line_no FROM ranked WHERE r = 1
