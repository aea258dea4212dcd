-- Quartiles, whiskers at the farthest values within 1.5 IQR, and outliers, per numeric column.
WITH s AS (SELECT TransactionId, 'CountryCode' AS column_name, CASE WHEN isnan(CAST(CountryCode AS DOUBLE)) THEN NULL ELSE CAST(CountryCode AS DOUBLE) END AS x FROM payments
    UNION ALL SELECT TransactionId, 'Amount' AS column_name, CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE CAST(Amount AS DOUBLE) END AS x FROM payments
    UNION ALL SELECT TransactionId, 'Value' AS column_name, CASE WHEN isnan(CAST(Value AS DOUBLE)) THEN NULL ELSE CAST(Value AS DOUBLE) END AS x FROM payments
    UNION ALL SELECT TransactionId, 'PricingStrategy' AS column_name, CASE WHEN isnan(CAST(PricingStrategy AS DOUBLE)) THEN NULL ELSE CAST(PricingStrategy AS DOUBLE) END AS x FROM payments
    UNION ALL SELECT TransactionId, 'FraudResult' AS column_name, CASE WHEN isnan(CAST(FraudResult AS DOUBLE)) THEN NULL ELSE CAST(FraudResult AS DOUBLE) END AS x FROM payments),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM s WHERE x IS NOT NULL GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, f.q1, f.median, f.q3, f.iqr,
       min(s.x) FILTER (WHERE s.x >= f.lo) AS whisker_low, max(s.x) FILTER (WHERE s.x <= f.hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE s.x < f.lo OR s.x > f.hi) AS BIGINT) AS outlier_count
FROM f JOIN s USING (column_name)
GROUP BY f.column_name, f.q1, f.median, f.q3, f.iqr
