-- Each author's five most similar authors among those sharing a profile bucket key.
WITH el AS (
    SELECT user_id, generate_subscripts(embedding, 1) AS i, unnest(embedding)::DOUBLE AS x FROM post_embeddings
),
means AS (SELECT user_id, i, avg(x) AS m FROM el GROUP BY user_id, i),
prof AS (SELECT user_id, list(m ORDER BY i) AS v FROM means GROUP BY user_id),
normed AS (SELECT user_id, v, sqrt(list_dot_product(v, v)) AS n FROM prof),
profiles AS (
    SELECT user_id, list_transform(v, lambda x: CASE WHEN n = 0 THEN 0.0 ELSE x / n END) AS v
    FROM normed
),
pn AS (SELECT user_id, v, sqrt(list_dot_product(v, v)) AS n FROM profiles),
planes AS (SELECT plane_id, weights FROM hash_planes WHERE table_no = 0 AND plane_id < 10),
bits AS (
    SELECT p.user_id, pl.plane_id, CASE WHEN list_dot_product(p.v, pl.weights) > 0 THEN '1' ELSE '0' END AS bit
    FROM pn p CROSS JOIN planes pl
),
keyed AS (
    SELECT pn.*, k.hash_key FROM pn
    JOIN (SELECT user_id, string_agg(bit, '_' ORDER BY plane_id) AS hash_key FROM bits GROUP BY user_id) k
      ON k.user_id = pn.user_id
),
pairs AS (
    SELECT a.user_id, b.user_id AS similar_user_id,
           CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0 ELSE list_dot_product(a.v, b.v) / (a.n * b.n) END AS similarity
    FROM keyed a JOIN keyed b ON a.hash_key = b.hash_key AND a.user_id <> b.user_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, similar_user_id) AS rank FROM pairs
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, similar_user_id, similarity FROM ranked WHERE rank <= 5
