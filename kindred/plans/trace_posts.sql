-- Posts by day of creation, how many of them each store has, and the mean wait until first shown.
WITH texts AS (
    SELECT decode(value) AS t, 'topic' AS store FROM post_messages WHERE value IS NOT NULL
    UNION ALL SELECT line, 'mirror' FROM feed_lines
),
parsed AS (SELECT store, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM texts),
posts AS (
    SELECT (j->>'tweet_id')::BIGINT AS id, bool_or(store = 'topic') AS in_topic, bool_or(store = 'mirror') AS in_mirror
    FROM parsed
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.tweet_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.user_id') = 'VARCHAR' AND json_type(j, '$.text') = 'VARCHAR'
    GROUP BY 1
),
paired AS (
    SELECT post_id_1 AS id FROM pair_log WHERE post_id_1 <> post_id_2
    UNION SELECT post_id_2 FROM pair_log WHERE post_id_1 <> post_id_2
),
shown AS (SELECT post_id AS id, min(shown_at) AS first FROM feed_impressions GROUP BY 1)
SELECT make_timestamp(p.id * 1000)::DATE AS day, count(*) AS n_posts,
       count(*) FILTER (in_topic) AS n_topic, count(*) FILTER (in_mirror) AS n_mirrored,
       count(*) FILTER (p.id IN (SELECT post_id FROM post_embeddings WHERE post_id IS NOT NULL)) AS n_embedded,
       count(*) FILTER (p.id IN (SELECT id FROM paired)) AS n_paired,
       count(s.id) AS n_shown,
       count(*) FILTER (p.id IN (SELECT post_id FROM like_events WHERE post_id IS NOT NULL)) AS n_liked,
       avg(epoch_us(s.first) / 1000 - p.id) AS mean_wait_ms
FROM posts p LEFT JOIN shown s ON s.id = p.id
GROUP BY 1
