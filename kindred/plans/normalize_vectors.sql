-- Every post vector divided by its norm, zero staying zero, stored as float.
WITH vec AS (
    SELECT post_id, user_id, batch_id, CAST(embedding AS DOUBLE[]) AS v,
           sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS n
    FROM post_embeddings
)
SELECT post_id, CAST(list_transform(v, lambda x: CASE WHEN n = 0 THEN 0.0 ELSE x / n END) AS FLOAT[]) AS unit FROM vec
