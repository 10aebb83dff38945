-- How often viewers liked, day by day, the authors they would have been recommended that morning.
WITH lines AS (
    SELECT file_name, line_no, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM feed_lines
),
feed AS (
    SELECT (j->>'tweet_id')::BIGINT AS post_id, arg_min(j->>'user_id', (file_name, line_no)) AS author
    FROM lines
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.tweet_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.user_id') = 'VARCHAR' AND json_type(j, '$.text') = 'VARCHAR'
    GROUP BY 1
),
likes AS (
    SELECT l.viewer_id, l.post_id, any_value(f.author) AS author, min(l.liked_at) AS liked_at
    FROM like_events l JOIN feed f ON f.post_id = l.post_id
    WHERE l.viewer_id IS NOT NULL GROUP BY 1, 2
),
days AS (SELECT DISTINCT viewer_id, liked_at::DATE AS day FROM likes),
seeds AS (
    SELECT d.viewer_id, d.day, arg_max(l.post_id, (l.liked_at, l.post_id)) AS seed
    FROM days d JOIN likes l ON l.viewer_id = d.viewer_id AND l.liked_at::DATE < d.day GROUP BY 1, 2
),
edges AS (
    SELECT post_id_1 AS seed, user_id_1 AS owner, post_id_2 AS other, user_id_2 AS user_id, similarity FROM pair_log
    UNION ALL SELECT post_id_2, user_id_2, post_id_1, user_id_1, similarity FROM pair_log
),
candidates AS (
    SELECT s.viewer_id, s.day, e.user_id, max(e.similarity) AS similarity
    FROM seeds s JOIN edges e ON e.seed = s.seed AND e.other <> e.seed
    WHERE greatest(e.seed, e.other) < epoch_ms(s.day::TIMESTAMP)
      AND e.user_id IS DISTINCT FROM s.viewer_id AND e.owner IS DISTINCT FROM s.viewer_id
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY viewer_id, day ORDER BY similarity DESC, user_id NULLS LAST) AS rank FROM candidates
),
best AS (
    SELECT r.viewer_id, r.day, min(r.rank) FILTER (h.author IS NOT NULL) AS rank
    FROM ranked r LEFT JOIN (SELECT DISTINCT viewer_id, liked_at::DATE AS day, author FROM likes) h
      ON h.viewer_id = r.viewer_id AND h.day = r.day AND h.author = r.user_id
    WHERE r.rank <= 5 GROUP BY 1, 2
)
SELECT day, count(*) AS n_viewers, count(rank) AS n_hits, count(rank) / count(*) AS hit_rate, avg(coalesce(1 / rank, 0)) AS mrr
FROM best GROUP BY day
