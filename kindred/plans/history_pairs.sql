-- Each batch's posts paired with same-bucket posts of earlier batches.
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
)
SELECT b.batch_id, a.post_id AS post_id_1, a.user_id AS user_id_1, b.post_id AS post_id_2, b.user_id AS user_id_2,
       CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0 ELSE list_dot_product(a.v, b.v) / (a.n * b.n) END AS similarity
FROM keyed a JOIN keyed b ON a.hash_key = b.hash_key AND a.batch_id < b.batch_id
