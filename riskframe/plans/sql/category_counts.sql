-- Row count of every non-null value of each identifier and categorical column.
WITH s AS (SELECT 'TransactionId' AS column_name, TransactionId AS value FROM payments WHERE TransactionId IS NOT NULL
    UNION ALL SELECT 'BatchId' AS column_name, BatchId AS value FROM payments WHERE BatchId IS NOT NULL
    UNION ALL SELECT 'AccountId' AS column_name, AccountId AS value FROM payments WHERE AccountId IS NOT NULL
    UNION ALL SELECT 'SubscriptionId' AS column_name, SubscriptionId AS value FROM payments WHERE SubscriptionId IS NOT NULL
    UNION ALL SELECT 'CustomerId' AS column_name, CustomerId AS value FROM payments WHERE CustomerId IS NOT NULL
    UNION ALL SELECT 'CurrencyCode' AS column_name, CurrencyCode AS value FROM payments WHERE CurrencyCode IS NOT NULL
    UNION ALL SELECT 'ProviderId' AS column_name, ProviderId AS value FROM payments WHERE ProviderId IS NOT NULL
    UNION ALL SELECT 'ProductId' AS column_name, ProductId AS value FROM payments WHERE ProductId IS NOT NULL
    UNION ALL SELECT 'ProductCategory' AS column_name, ProductCategory AS value FROM payments WHERE ProductCategory IS NOT NULL
    UNION ALL SELECT 'ChannelId' AS column_name, ChannelId AS value FROM payments WHERE ChannelId IS NOT NULL)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS count FROM s GROUP BY column_name, value
