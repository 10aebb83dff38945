-- Per bucket key: posts, same-bucket pairs, min/mean/max pair cosine and pairs at least 0.9 similar.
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
pairs AS (
    SELECT a.hash_key, CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0 ELSE list_dot_product(a.v, b.v) / (a.n * b.n) END AS similarity
    FROM keyed a JOIN keyed b ON a.hash_key = b.hash_key AND a.post_id < b.post_id
),
posts AS (SELECT hash_key, count(*) AS n_posts FROM keyed GROUP BY hash_key),
stats AS (
    SELECT hash_key, count(*) AS n_pairs, min(similarity) AS min_similarity, avg(similarity) AS mean_similarity,
           max(similarity) AS max_similarity, count(*) FILTER (WHERE similarity >= 0.9) AS n_near
    FROM pairs GROUP BY hash_key
)
SELECT p.hash_key, p.n_posts, CAST(coalesce(s.n_pairs, 0) AS BIGINT) AS n_pairs, s.min_similarity, s.mean_similarity,
       s.max_similarity, CAST(coalesce(s.n_near, 0) AS BIGINT) AS n_near
FROM posts p LEFT JOIN stats s ON s.hash_key = p.hash_key
