-- Final state of the like stream recommendations: top five authors per viewer's latest liked feed post.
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
seeds AS (
    SELECT viewer_id, post_id AS seed
    FROM (SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY liked_at DESC, post_id DESC) AS r FROM likes)
    WHERE r = 1
),
edges AS (
    SELECT post_id_1 AS s, user_id_1 AS owner, user_id_2 AS cand, similarity FROM pair_log WHERE post_id_1 <> post_id_2
    UNION ALL
    SELECT post_id_2, user_id_2, user_id_1, similarity FROM pair_log WHERE post_id_1 <> post_id_2
),
scores AS (
    SELECT v.viewer_id, v.seed, e.cand AS user_id, max(e.similarity) AS score
    FROM seeds v JOIN edges e ON e.s = v.seed
    WHERE e.cand IS DISTINCT FROM v.viewer_id AND e.owner IS DISTINCT FROM v.viewer_id
    GROUP BY v.viewer_id, v.seed, e.cand
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY score DESC, user_id ASC NULLS LAST) AS rank
    FROM scores
)
SELECT viewer_id, seed AS seed_post_id, CAST(rank AS INTEGER) AS rank, user_id, score
FROM ranked WHERE rank <= 5
