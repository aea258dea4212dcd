-- Recency (whole days), frequency and monetary value at the default snapshot.
WITH p AS (SELECT CustomerId, CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_strptime(substr(TransactionStartTime, 1, 10) || ' ' || substr(TransactionStartTime, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(coalesce(try_cast(rpad(substr(regexp_extract(TransactionStartTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
    END AS t, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM payments),
snap AS (SELECT max(t) + INTERVAL 1 DAY AS s FROM p)
SELECT CustomerId,
       CAST(floor(date_diff('microsecond', max(t), (SELECT s FROM snap)) / 86400000000.0) AS BIGINT) AS recency,
       CAST(count(a) AS BIGINT) AS frequency,
       CAST(coalesce(sum(a), 0) AS DOUBLE) AS monetary
FROM p WHERE CustomerId IS NOT NULL 
GROUP BY CustomerId
