-- Each request's seed post looked up in the keyed store.
WITH req AS (
    SELECT request_id, viewer_id, top_k, TRY_CAST(t AS BIGINT) AS seed
    FROM (SELECT *, trim(seed_post_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t FROM recommend_requests)
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
store AS (
    SELECT key, post FROM (
        SELECT key, post, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r FROM store_writes
    ) WHERE r = 1
)
SELECT r.request_id, r.seed AS key, s.key IS NOT NULL AS found, s.post
FROM req r LEFT JOIN store s ON s.key = r.seed
