-- Post vectors with a problem: the first of null, null element, wrong width, non-finite, all zero.
WITH w AS (SELECT len(weights) AS width FROM hash_planes WHERE table_no = 0 AND plane_id = 0),
checked AS (
    SELECT post_id,
           CASE WHEN embedding IS NULL THEN 'null_vector'
                WHEN list_count(embedding) < len(embedding) THEN 'null_element'
                WHEN len(embedding) <> (SELECT width FROM w) THEN 'wrong_width'
                WHEN len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
                WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero_norm'
           END AS problem
    FROM post_embeddings
)
SELECT post_id, problem FROM checked WHERE problem IS NOT NULL
