-- Per-customer amount aggregates and latest wall-clock event time over all delivered payments.
SELECT CustomerId,
       CAST(count(a) AS BIGINT) AS transaction_count,
       CAST(coalesce(sum(a), 0) AS DOUBLE) AS total_transaction_amount,
       avg(a) AS avg_transaction_amount,
       CAST(coalesce(stddev_samp(a), 0) AS DOUBLE) AS std_transaction_amount,
       max(t) AS last_event_time
FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_strptime(substr(TransactionStartTime, 1, 10) || ' ' || substr(TransactionStartTime, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(coalesce(try_cast(rpad(substr(regexp_extract(TransactionStartTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
    END AS t FROM payments WHERE CustomerId IS NOT NULL)
GROUP BY CustomerId
