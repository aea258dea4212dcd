-- Customers ordered by MD5 within their class (largest label); first 20% are test.
WITH tf AS (SELECT * FROM (SELECT TransactionId, CustomerId, CASE WHEN isnan(CAST(CountryCode AS DOUBLE)) THEN NULL ELSE CAST(CountryCode AS DOUBLE) END AS CountryCode, CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE CAST(Amount AS DOUBLE) END AS Amount, CASE WHEN isnan(CAST(Value AS DOUBLE)) THEN NULL ELSE CAST(Value AS DOUBLE) END AS Value,
           CASE WHEN isnan(CAST(PricingStrategy AS DOUBLE)) THEN NULL ELSE CAST(PricingStrategy AS DOUBLE) END AS PricingStrategy, CASE WHEN isnan(CAST(FraudResult AS DOUBLE)) THEN NULL ELSE CAST(FraudResult AS DOUBLE) END AS FraudResult, is_high_risk
    FROM labeled_transactions) WHERE is_high_risk IN (0, 1) AND CountryCode IS NOT NULL AND Amount IS NOT NULL AND Value IS NOT NULL AND PricingStrategy IS NOT NULL AND FraudResult IS NOT NULL AND CustomerId IS NOT NULL),
c AS (SELECT CustomerId, max(is_high_risk) AS cls FROM tf GROUP BY CustomerId),
o AS (SELECT *, row_number() OVER (PARTITION BY cls ORDER BY md5('42:' || CustomerId)) - 1 AS pos,
             count(*) OVER (PARTITION BY cls) AS size FROM c),
s AS (SELECT CustomerId, CASE WHEN pos < CAST(floor(0.2 * size + 0.5) AS BIGINT) THEN 'test' ELSE 'train' END AS split FROM o)
SELECT tf.TransactionId, tf.CustomerId, tf.is_high_risk, s.split FROM tf JOIN s USING (CustomerId)
