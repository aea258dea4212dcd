-- Gaussian kernel density (bandwidth s * n^(-1/5)) on 200 points from min to max.
WITH s AS (SELECT TransactionId, 'CountryCode' AS column_name, CASE WHEN isnan(CAST(CountryCode AS DOUBLE)) THEN NULL ELSE CAST(CountryCode AS DOUBLE) END AS x FROM payments
    UNION ALL SELECT TransactionId, 'Amount' AS column_name, CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE CAST(Amount AS DOUBLE) END AS x FROM payments
    UNION ALL SELECT TransactionId, 'Value' AS column_name, CASE WHEN isnan(CAST(Value AS DOUBLE)) THEN NULL ELSE CAST(Value AS DOUBLE) END AS x FROM payments
    UNION ALL SELECT TransactionId, 'PricingStrategy' AS column_name, CASE WHEN isnan(CAST(PricingStrategy AS DOUBLE)) THEN NULL ELSE CAST(PricingStrategy AS DOUBLE) END AS x FROM payments
    UNION ALL SELECT TransactionId, 'FraudResult' AS column_name, CASE WHEN isnan(CAST(FraudResult AS DOUBLE)) THEN NULL ELSE CAST(FraudResult AS DOUBLE) END AS x FROM payments),
st AS (SELECT column_name, count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi, count(DISTINCT x) AS d
       FROM s WHERE x IS NOT NULL GROUP BY column_name),
g AS (SELECT column_name, n, sd * pow(n, -0.2) AS h, lo, (hi - lo) / 199 AS step FROM st WHERE d >= 2),
v AS (SELECT column_name, x, count(*) AS c FROM s WHERE x IS NOT NULL GROUP BY column_name, x),
pts AS (SELECT g.*, p.range AS point FROM g, range(200) p)
SELECT pts.column_name, CAST(pts.point AS INTEGER) AS point, pts.lo + pts.point * pts.step AS x,
       sum(v.c * exp(-pow(pts.lo + pts.point * pts.step - v.x, 2) / (2 * pts.h * pts.h))) / (pts.n * pts.h * sqrt(2 * pi())) AS density
FROM pts JOIN v USING (column_name)
GROUP BY pts.column_name, pts.point, pts.lo, pts.step, pts.h, pts.n
