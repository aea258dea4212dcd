-- Every payment with its customer's amount aggregates.
WITH agg AS (
    SELECT CustomerId,
           CAST(coalesce(sum(a), 0) AS DOUBLE) AS total_transaction_amount,
           avg(a) AS avg_transaction_amount,
           CAST(count(a) AS BIGINT) AS transaction_count,
           CAST(coalesce(stddev_samp(a), 0) AS DOUBLE) AS std_transaction_amount
    FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM payments WHERE CustomerId IS NOT NULL)
    GROUP BY CustomerId
)
SELECT p.TransactionId, p.CustomerId, g.total_transaction_amount, g.avg_transaction_amount,
       g.transaction_count, coalesce(g.std_transaction_amount, 0.0) AS std_transaction_amount
FROM payments p LEFT JOIN agg g ON p.CustomerId = g.CustomerId
