-- Per customer: total, mean, count and sample deviation of non-NaN amounts.
SELECT CustomerId,
       CAST(coalesce(sum(a), 0) AS DOUBLE) AS total_transaction_amount,
       avg(a) AS avg_transaction_amount,
       CAST(count(a) AS BIGINT) AS transaction_count,
       CAST(coalesce(stddev_samp(a), 0) AS DOUBLE) AS std_transaction_amount
FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM payments WHERE CustomerId IS NOT NULL)
GROUP BY CustomerId
