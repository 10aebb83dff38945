-- Accepted messages (retries kept) with their vector's batch and bucket key.
WITH msgs AS (
    SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM post_messages
),
decoded AS (
    SELECT partition, "offset", "timestamp", value,
           CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
                WHEN json_type(j, '$.tweet_id') IS NULL OR json_type(j, '$.tweet_id') NOT IN ('BIGINT', 'UBIGINT')
                     OR TRY_CAST(json_extract(j, '$.tweet_id') AS BIGINT) IS NULL THEN 'bad_id'
                WHEN json_type(j, '$.user_id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_user'
                WHEN json_type(j, '$.text') IS DISTINCT FROM 'VARCHAR' THEN 'bad_text'
           END AS reason,
           TRY_CAST(json_extract(j, '$.tweet_id') AS BIGINT) AS post_id,
           json_extract_string(j, '$.user_id') AS user_id,
           json_extract_string(j, '$.text') AS text
    FROM msgs
),
planes AS (
    SELECT plane_id, weights FROM hash_planes WHERE table_no = 0 AND plane_id < 10
),
bits AS (
    SELECT e.post_id, p.plane_id,
           CASE WHEN list_dot_product(CAST(e.embedding AS DOUBLE[]), p.weights) > 0 THEN '1' ELSE '0' END AS bit
    FROM post_embeddings e CROSS JOIN planes p
),
keyed AS (
    SELECT e.post_id, e.user_id, e.batch_id, CAST(e.embedding AS DOUBLE[]) AS v,
           sqrt(list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(e.embedding AS DOUBLE[]))) AS n,
           k.hash_key
    FROM post_embeddings e
    JOIN (SELECT post_id, string_agg(bit, '_' ORDER BY plane_id) AS hash_key FROM bits GROUP BY post_id) k
      ON k.post_id = e.post_id
)
SELECT m.partition, m."offset", m.post_id, m.user_id, m.text, k.batch_id, k.hash_key
FROM decoded m JOIN keyed k ON k.post_id = m.post_id
WHERE m.reason IS NULL
