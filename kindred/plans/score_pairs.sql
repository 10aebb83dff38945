-- Distinct stored pairs rescored by the cosine of the current vectors.
WITH vec AS (
    SELECT post_id, user_id, batch_id, CAST(embedding AS DOUBLE[]) AS v,
           sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS n
    FROM post_embeddings
),
ids AS (
    SELECT DISTINCT least(post_id_1, post_id_2) AS p1, greatest(post_id_1, post_id_2) AS p2
    FROM pair_log WHERE post_id_1 <> post_id_2
)
SELECT i.p1 AS post_id_1, i.p2 AS post_id_2, CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0 ELSE list_dot_product(a.v, b.v) / (a.n * b.n) END AS similarity
FROM ids i JOIN vec a ON a.post_id = i.p1 JOIN vec b ON b.post_id = i.p2
