-- Train rows numbered in MD5 order within class; fold = number mod 3.
WITH tf AS (SELECT * FROM (SELECT TransactionId, CustomerId, CASE WHEN isnan(CAST(CountryCode AS DOUBLE)) THEN NULL ELSE CAST(CountryCode AS DOUBLE) END AS CountryCode, CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE CAST(Amount AS DOUBLE) END AS Amount, CASE WHEN isnan(CAST(Value AS DOUBLE)) THEN NULL ELSE CAST(Value AS DOUBLE) END AS Value,
           CASE WHEN isnan(CAST(PricingStrategy AS DOUBLE)) THEN NULL ELSE CAST(PricingStrategy AS DOUBLE) END AS PricingStrategy, CASE WHEN isnan(CAST(FraudResult AS DOUBLE)) THEN NULL ELSE CAST(FraudResult AS DOUBLE) END AS FraudResult, is_high_risk
    FROM labeled_transactions) WHERE is_high_risk IN (0, 1) AND CountryCode IS NOT NULL AND Amount IS NOT NULL AND Value IS NOT NULL AND PricingStrategy IS NOT NULL AND FraudResult IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY is_high_risk ORDER BY md5('42:' || TransactionId)) - 1 AS pos,
             count(*) OVER (PARTITION BY is_high_risk) AS size FROM tf),
q AS (SELECT *, CAST(floor(0.2 * size + 0.5) AS BIGINT) AS quota FROM o)
SELECT TransactionId, is_high_risk, CAST((pos - quota) % 3 AS INTEGER) AS fold FROM q WHERE pos >= quota
