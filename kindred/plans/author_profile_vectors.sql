-- One profile per author: element-wise mean of their vectors, normalised, stored as float.
WITH el AS (
    SELECT user_id, post_id, generate_subscripts(embedding, 1) AS i, unnest(embedding)::DOUBLE AS x FROM post_embeddings
),
means AS (
    SELECT user_id, i, avg(x) AS m FROM el GROUP BY user_id, i
),
prof AS (
    SELECT user_id, list(m ORDER BY i) AS v FROM means GROUP BY user_id
),
normed AS (
    SELECT user_id, v, sqrt(list_dot_product(v, v)) AS n FROM prof
),
counts AS (SELECT user_id, count(*) AS n_posts FROM post_embeddings GROUP BY user_id)
SELECT c.user_id, c.n_posts, CAST(list_transform(v, lambda x: CASE WHEN n = 0 THEN 0.0 ELSE x / n END) AS FLOAT[]) AS profile
FROM normed p JOIN counts c ON c.user_id = p.user_id
