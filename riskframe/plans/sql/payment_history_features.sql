-- Each payment with its customer's behaviour strictly before it.
WITH p AS (
    SELECT TransactionId, CustomerId, CASE WHEN NOT isnan(Amount) THEN Amount END AS x,
           CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN try_strptime(substr(TransactionStartTime, 1, 10) || ' ' || substr(TransactionStartTime, 12, 8), '%Y-%m-%d %H:%M:%S')
                     + to_microseconds(coalesce(try_cast(rpad(substr(regexp_extract(TransactionStartTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
           END AS event_time
    FROM payments),
h AS (
    SELECT TransactionId, CustomerId, event_time, count(x) OVER past AS n, sum(x) OVER past AS total, avg(x) OVER past AS mean,
           stddev_samp(x) OVER past AS sd, max(event_time) OVER past AS latest,
           count(*) OVER (PARTITION BY CustomerId ORDER BY event_time
                          RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS recent
    FROM p WHERE CustomerId IS NOT NULL AND event_time IS NOT NULL
    WINDOW past AS (PARTITION BY CustomerId ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT TransactionId, CustomerId, event_time, n AS prior_count, coalesce(total, 0.0) AS prior_total, mean AS prior_avg,
       coalesce(sd, 0.0) AS prior_std, recent AS prior_30d_rows,
       CAST(floor(date_diff('microsecond', latest, event_time) / 86400000000) AS BIGINT) AS days_since_previous
FROM h
UNION ALL
SELECT TransactionId, CustomerId, event_time, NULL, NULL, NULL, NULL, NULL, NULL FROM p WHERE CustomerId IS NULL OR event_time IS NULL
