-- Bucket pairs computed from the vectors, then top five authors per viewer's latest liked feed post.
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
planes AS (
    SELECT plane_id, weights FROM hash_planes WHERE table_no = 0 AND plane_id < 10
),
bits AS (
    SELECT e.post_id, p.plane_id,
           CASE WHEN list_dot_product(CAST(e.embedding AS DOUBLE[]), p.weights) > 0 THEN '1' ELSE '0' END AS bit
    FROM post_embeddings e CROSS JOIN planes p
),
keyed AS (
    SELECT e.post_id, e.user_id, e.batch_id, CAST(e.embedding AS DOUBLE[]) AS v,
           sqrt(list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(e.embedding AS DOUBLE[]))) AS n,
           k.hash_key
    FROM post_embeddings e
    JOIN (SELECT post_id, string_agg(bit, '_' ORDER BY plane_id) AS hash_key FROM bits GROUP BY post_id) k
      ON k.post_id = e.post_id
),
pairs AS (
    SELECT a.post_id AS p1, a.user_id AS u1, b.post_id AS p2, b.user_id AS u2, CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0 ELSE list_dot_product(a.v, b.v) / (a.n * b.n) END AS similarity
    FROM keyed a JOIN keyed b ON a.hash_key = b.hash_key AND a.post_id < b.post_id
),
edges AS (
    SELECT p1 AS s, u1 AS owner, u2 AS cand, similarity FROM pairs
    UNION ALL
    SELECT p2, u2, u1, similarity FROM pairs
),
scores AS (
    SELECT v.viewer_id, v.seed, e.cand AS user_id, max(e.similarity) AS score
    FROM seeds v JOIN edges e ON e.s = v.seed
    WHERE e.cand IS DISTINCT FROM v.viewer_id AND e.owner IS DISTINCT FROM v.viewer_id
    GROUP BY v.viewer_id, v.seed, e.cand
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY score DESC, user_id ASC NULLS LAST) AS rank FROM scores
)
SELECT viewer_id, seed AS seed_post_id, CAST(rank AS INTEGER) AS rank, user_id, score FROM ranked WHERE rank <= 5
