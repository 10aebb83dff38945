-- The five nearest posts to each requested seed by squared L2 between unit vectors.
WITH req AS (
    SELECT request_id, viewer_id, top_k, TRY_CAST(t AS BIGINT) AS seed
    FROM (SELECT *, trim(seed_post_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t FROM recommend_requests)
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
vec AS (
    SELECT post_id, user_id, batch_id, CAST(embedding AS DOUBLE[]) AS v,
           sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS n
    FROM post_embeddings
),
units AS (SELECT post_id, list_transform(v, lambda x: CASE WHEN n = 0 THEN 0.0 ELSE x / n END) AS u FROM vec),
seeds AS (SELECT DISTINCT seed FROM req WHERE seed IN (SELECT post_id FROM post_embeddings)),
dist AS (
    SELECT s.seed, p.post_id,
           list_sum(list_transform(list_zip(q.u, p.u), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS distance
    FROM seeds s JOIN units q ON q.post_id = s.seed JOIN units p ON p.post_id <> s.seed
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed ORDER BY distance, post_id) AS rank FROM dist)
SELECT seed AS seed_post_id, CAST(rank AS INTEGER) AS rank, post_id, distance FROM ranked WHERE rank <= 5
