-- count, mean, sample std, min, interpolated quartiles and max per numeric column.
SELECT 'CountryCode' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(CountryCode AS DOUBLE)) THEN NULL ELSE CAST(CountryCode AS DOUBLE) END AS x FROM payments)
UNION ALL
SELECT 'Amount' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE CAST(Amount AS DOUBLE) END AS x FROM payments)
UNION ALL
SELECT 'Value' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(Value AS DOUBLE)) THEN NULL ELSE CAST(Value AS DOUBLE) END AS x FROM payments)
UNION ALL
SELECT 'PricingStrategy' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(PricingStrategy AS DOUBLE)) THEN NULL ELSE CAST(PricingStrategy AS DOUBLE) END AS x FROM payments)
UNION ALL
SELECT 'FraudResult' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST(FraudResult AS DOUBLE)) THEN NULL ELSE CAST(FraudResult AS DOUBLE) END AS x FROM payments)