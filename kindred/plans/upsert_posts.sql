-- The keyed post store: last write per key (even a null post), keys in first-insert order.
WITH last AS (
    SELECT key, post FROM (
        SELECT key, post, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r FROM store_writes
    ) WHERE r = 1
),
agg AS (
    SELECT key, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_writes FROM store_writes GROUP BY key
)
SELECT a.key, CAST(row_number() OVER (ORDER BY a.first_seq) AS BIGINT) AS position, l.post,
       a.first_seq, a.last_seq, a.n_writes
FROM agg a JOIN last l ON l.key = a.key
