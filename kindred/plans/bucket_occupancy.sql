-- Posts and same-bucket pairs per bucket key, ranked by size.
WITH planes AS (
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
counts AS (SELECT hash_key, count(*) AS n_posts FROM keyed GROUP BY hash_key)
SELECT hash_key, n_posts, CAST(n_posts * (n_posts - 1) / 2 AS BIGINT) AS n_pairs,
       CAST(row_number() OVER (ORDER BY n_posts DESC, hash_key ASC) AS INTEGER) AS rank
FROM counts
