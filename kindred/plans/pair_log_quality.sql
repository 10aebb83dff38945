-- Rows, distinct pairs, self-pair rows, repeated rows and flipped pairs of the stored pair table.
WITH oriented AS (SELECT post_id_1, post_id_2, count(*) AS n FROM pair_log GROUP BY post_id_1, post_id_2),
unordered AS (
    SELECT least(post_id_1, post_id_2) AS a, greatest(post_id_1, post_id_2) AS b,
           count(*) AS orientations, sum(n) AS n
    FROM oriented GROUP BY 1, 2
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE a <> b) AS BIGINT) AS n_pairs,
       CAST(coalesce(sum(n) FILTER (WHERE a = b), 0) AS BIGINT) AS n_self_rows,
       CAST(coalesce(sum(n - orientations), 0) AS BIGINT) AS n_repeated_rows,
       CAST(count(*) FILTER (WHERE a <> b AND orientations > 1) AS BIGINT) AS n_flipped_pairs
FROM unordered
