-- Wall-clock event time (zone suffix ignored) and its parts.
WITH p AS (SELECT TransactionId, CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_strptime(substr(TransactionStartTime, 1, 10) || ' ' || substr(TransactionStartTime, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(coalesce(try_cast(rpad(substr(regexp_extract(TransactionStartTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
    END AS event_time FROM payments)
SELECT TransactionId, event_time,
       CAST(hour(event_time) AS INTEGER) AS transaction_hour,
       CAST(day(event_time) AS INTEGER) AS transaction_day,
       CAST(month(event_time) AS INTEGER) AS transaction_month,
       CAST(year(event_time) AS INTEGER) AS transaction_year
FROM p
