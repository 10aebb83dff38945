-- The fewest table-0 hyperplane bits (1-24) whose same-bucket pair count is at most 50 per post.
WITH planes AS (SELECT plane_id, weights FROM hash_planes WHERE table_no = 0 AND plane_id < 24),
bits AS (
    SELECT e.post_id, p.plane_id,
           CASE WHEN list_dot_product(CAST(e.embedding AS DOUBLE[]), p.weights) > 0 THEN '1' ELSE '0' END AS bit
    FROM post_embeddings e CROSS JOIN planes p
),
widths AS (SELECT range AS b FROM range(1, 25)),
keys AS (
    SELECT w.b, bt.post_id, string_agg(bt.bit, '_' ORDER BY bt.plane_id) AS k
    FROM widths w JOIN bits bt ON bt.plane_id < w.b
    GROUP BY w.b, bt.post_id
),
buckets AS (SELECT b, k, count(*) AS n FROM keys GROUP BY b, k),
stats AS (
    SELECT b, CAST(sum(n * (n - 1) / 2) AS BIGINT) AS n_pairs, count(*) AS n_buckets,
           max(n) AS largest_bucket, CAST(sum(n) AS BIGINT) AS n_posts
    FROM buckets GROUP BY b
),
chosen AS (SELECT coalesce(min(b) FILTER (WHERE n_pairs <= 50 * n_posts), 24) AS bits FROM stats)
SELECT CAST(s.b AS INTEGER) AS bits, s.n_pairs, s.n_buckets, s.largest_bucket, s.n_posts
FROM stats s JOIN chosen c ON s.b = c.bits
