-- Missing (null, or NaN in doubles) count and percentage per column that has any.
SELECT * FROM (
SELECT 'TransactionId' AS column_name, CAST(count(*) FILTER (WHERE TransactionId IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE TransactionId IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'BatchId' AS column_name, CAST(count(*) FILTER (WHERE BatchId IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE BatchId IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'AccountId' AS column_name, CAST(count(*) FILTER (WHERE AccountId IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE AccountId IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'SubscriptionId' AS column_name, CAST(count(*) FILTER (WHERE SubscriptionId IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE SubscriptionId IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'CustomerId' AS column_name, CAST(count(*) FILTER (WHERE CustomerId IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE CustomerId IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'CurrencyCode' AS column_name, CAST(count(*) FILTER (WHERE CurrencyCode IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE CurrencyCode IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'CountryCode' AS column_name, CAST(count(*) FILTER (WHERE CountryCode IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE CountryCode IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'ProviderId' AS column_name, CAST(count(*) FILTER (WHERE ProviderId IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ProviderId IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'ProductId' AS column_name, CAST(count(*) FILTER (WHERE ProductId IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ProductId IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'ProductCategory' AS column_name, CAST(count(*) FILTER (WHERE ProductCategory IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ProductCategory IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'ChannelId' AS column_name, CAST(count(*) FILTER (WHERE ChannelId IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ChannelId IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'Amount' AS column_name, CAST(count(*) FILTER (WHERE (Amount IS NULL OR isnan(Amount))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE (Amount IS NULL OR isnan(Amount))) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'Value' AS column_name, CAST(count(*) FILTER (WHERE (Value IS NULL OR isnan(Value))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE (Value IS NULL OR isnan(Value))) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'TransactionStartTime' AS column_name, CAST(count(*) FILTER (WHERE TransactionStartTime IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE TransactionStartTime IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'PricingStrategy' AS column_name, CAST(count(*) FILTER (WHERE PricingStrategy IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE PricingStrategy IS NULL) / count(*) AS missing_pct FROM payments
UNION ALL
SELECT 'FraudResult' AS column_name, CAST(count(*) FILTER (WHERE FraudResult IS NULL) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE FraudResult IS NULL) / count(*) AS missing_pct FROM payments
) WHERE missing_count > 0 ORDER BY missing_count DESC, column_name
