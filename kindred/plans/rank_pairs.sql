-- Every stored pair of each requested seed, most similar first.
WITH req AS (
    SELECT request_id, viewer_id, top_k, TRY_CAST(t AS BIGINT) AS seed
    FROM (SELECT *, trim(seed_post_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t FROM recommend_requests)
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
seeds AS (SELECT DISTINCT seed FROM req),
edges AS (
    SELECT post_id_1 AS s, user_id_1 AS owner, post_id_2 AS c, user_id_2 AS cand, similarity
    FROM pair_log WHERE post_id_1 <> post_id_2
    UNION ALL
    SELECT post_id_2, user_id_2, post_id_1, user_id_1, similarity
    FROM pair_log WHERE post_id_1 <> post_id_2
)
SELECT s.seed AS seed_post_id,
       CAST(row_number() OVER (PARTITION BY s.seed ORDER BY e.similarity DESC, e.c ASC) AS INTEGER) AS rank,
       e.c AS other_post_id, e.cand AS other_user_id, e.similarity
FROM seeds s JOIN edges e ON e.s = s.seed
