-- Messages, rejects and delays of the topic for each UTC hour.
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
timed AS (
    SELECT time_bucket(INTERVAL 1 hour, "timestamp") AS hour, reason, CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) - post_id AS delay
    FROM decoded
)
SELECT hour, count(*) AS n_messages, count(reason) AS n_rejected, count(reason) / count(*) AS error_rate,
       avg(delay) FILTER (reason IS NULL) AS mean_delay_ms,
       quantile_disc(delay, 0.95) FILTER (reason IS NULL) AS p95_delay_ms,
       max(delay) FILTER (reason IS NULL) AS max_delay_ms
FROM timed GROUP BY hour
