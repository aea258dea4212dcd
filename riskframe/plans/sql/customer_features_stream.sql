-- Every payment with time parts and its customer's stored amount aggregates.
WITH agg AS (
    SELECT CustomerId,
           CAST(coalesce(sum(a), 0) AS DOUBLE) AS total_transaction_amount,
           avg(a) AS avg_transaction_amount,
           CAST(count(a) AS BIGINT) AS transaction_count,
           CAST(coalesce(stddev_samp(a), 0) AS DOUBLE) AS std_transaction_amount
    FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM payments WHERE CustomerId IS NOT NULL)
    GROUP BY CustomerId
),
p AS (SELECT TransactionId, CustomerId, CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_strptime(substr(TransactionStartTime, 1, 10) || ' ' || substr(TransactionStartTime, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(coalesce(try_cast(rpad(substr(regexp_extract(TransactionStartTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
    END AS event_time FROM payments)
SELECT p.TransactionId,
       CAST(hour(event_time) AS INTEGER) AS transaction_hour, CAST(day(event_time) AS INTEGER) AS transaction_day,
       CAST(month(event_time) AS INTEGER) AS transaction_month, CAST(year(event_time) AS INTEGER) AS transaction_year,
       g.total_transaction_amount, g.avg_transaction_amount, g.transaction_count,
       coalesce(g.std_transaction_amount, 0.0) AS std_transaction_amount
FROM p LEFT JOIN agg g ON p.CustomerId = g.CustomerId
