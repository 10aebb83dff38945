-- Every shown post with the like it led to and the likes known when it was shown.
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
    FROM like_events l LEFT JOIN feed f ON f.post_id = l.post_id
    WHERE l.viewer_id IS NOT NULL AND l.post_id IS NOT NULL
    GROUP BY 1, 2
),
shown AS (
    SELECT DISTINCT i.impression_id, i.viewer_id, i.post_id, i.shown_at, f.author
    FROM feed_impressions i LEFT JOIN feed f ON f.post_id = i.post_id
    WHERE i.viewer_id IS NOT NULL
),
outcomes AS (
    SELECT s.impression_id, max(l.liked_at) AS liked_at
    FROM shown s JOIN likes l ON l.viewer_id = s.viewer_id AND l.post_id = s.post_id AND l.liked_at >= s.shown_at
    WHERE NOT EXISTS (
        SELECT 1 FROM shown n
        WHERE n.viewer_id = s.viewer_id AND n.post_id = s.post_id AND n.shown_at <= l.liked_at
          AND (n.shown_at, n.impression_id) > (s.shown_at, s.impression_id))
    GROUP BY 1
),
of_post AS (
    SELECT s.impression_id, count(*) AS n FROM shown s JOIN likes l ON l.post_id = s.post_id AND l.liked_at < s.shown_at GROUP BY 1
),
of_viewer AS (
    SELECT s.impression_id, count(*) AS n, count(*) FILTER (l.author = s.author) AS n_author
    FROM shown s JOIN likes l ON l.viewer_id = s.viewer_id AND l.liked_at < s.shown_at GROUP BY 1
)
SELECT s.impression_id, s.viewer_id, s.post_id, s.shown_at, o.liked_at,
       coalesce(p.n, 0) AS n_post_likes, coalesce(v.n, 0) AS n_viewer_likes, coalesce(v.n_author, 0) AS n_author_likes
FROM shown s
LEFT JOIN outcomes o USING (impression_id) LEFT JOIN of_post p USING (impression_id) LEFT JOIN of_viewer v USING (impression_id)
