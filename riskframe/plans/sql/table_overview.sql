-- Each column: position, type, row count and present values.
SELECT 'TransactionId' AS column_name, 1 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (TransactionId IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'BatchId' AS column_name, 2 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (BatchId IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'AccountId' AS column_name, 3 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (AccountId IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'SubscriptionId' AS column_name, 4 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (SubscriptionId IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'CustomerId' AS column_name, 5 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (CustomerId IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'CurrencyCode' AS column_name, 6 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (CurrencyCode IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'CountryCode' AS column_name, 7 AS position, 'int' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (CountryCode IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'ProviderId' AS column_name, 8 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (ProviderId IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'ProductId' AS column_name, 9 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (ProductId IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'ProductCategory' AS column_name, 10 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (ProductCategory IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'ChannelId' AS column_name, 11 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (ChannelId IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'Amount' AS column_name, 12 AS position, 'double' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT ((Amount IS NULL OR isnan(Amount)))) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'Value' AS column_name, 13 AS position, 'double' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT ((Value IS NULL OR isnan(Value)))) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'TransactionStartTime' AS column_name, 14 AS position, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (TransactionStartTime IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'PricingStrategy' AS column_name, 15 AS position, 'int' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (PricingStrategy IS NULL)) AS BIGINT) AS non_null_count FROM payments
UNION ALL
SELECT 'FraudResult' AS column_name, 16 AS position, 'int' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT (FraudResult IS NULL)) AS BIGINT) AS non_null_count FROM payments
