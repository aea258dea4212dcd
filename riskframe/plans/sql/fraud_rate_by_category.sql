-- Rows, confirmed frauds and fraud rate per value (null included) of each categorical column.
WITH s AS (SELECT 'CurrencyCode' AS column_name, CAST(CurrencyCode AS VARCHAR) AS value, FraudResult FROM payments
    UNION ALL SELECT 'ProviderId' AS column_name, CAST(ProviderId AS VARCHAR) AS value, FraudResult FROM payments
    UNION ALL SELECT 'ProductCategory' AS column_name, CAST(ProductCategory AS VARCHAR) AS value, FraudResult FROM payments
    UNION ALL SELECT 'ChannelId' AS column_name, CAST(ChannelId AS VARCHAR) AS value, FraudResult FROM payments
    UNION ALL SELECT 'PricingStrategy' AS column_name, CAST(PricingStrategy AS VARCHAR) AS value, FraudResult FROM payments)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE FraudResult = 1) AS BIGINT) AS fraud,
       count(*) FILTER (WHERE FraudResult = 1) / count(*) AS fraud_rate
FROM s GROUP BY column_name, value
