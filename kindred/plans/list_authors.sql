-- Distinct feed authors in code-point order with their distinct post counts.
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
authors AS (SELECT user_id, count(DISTINCT post_id) AS n_posts FROM feed GROUP BY user_id)
SELECT user_id, CAST(row_number() OVER (ORDER BY CAST(user_id AS BLOB)) AS INTEGER) AS position, n_posts FROM authors
