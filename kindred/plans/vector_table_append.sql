-- The vector table after appending all batches: dense ids in (batch_id, post_id) order.
WITH vec AS (
    SELECT post_id, user_id, batch_id, CAST(embedding AS DOUBLE[]) AS v,
           sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS n
    FROM post_embeddings
)
SELECT CAST(row_number() OVER (ORDER BY batch_id, post_id) - 1 AS BIGINT) AS vector_id, post_id,
       CAST(list_transform(v, lambda x: CASE WHEN n = 0 THEN 0.0 ELSE x / n END) AS FLOAT[]) AS unit
FROM vec
