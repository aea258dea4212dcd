-- Typed payments whose event time parses (wall clock), NaN amounts as null.
SELECT * FROM (
SELECT TransactionId,
       BatchId,
       AccountId,
       SubscriptionId,
       CustomerId,
       CurrencyCode,
       CountryCode,
       ProviderId,
       ProductId,
       ProductCategory,
       ChannelId,
       CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
       CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value,
       CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_strptime(substr(TransactionStartTime, 1, 10) || ' ' || substr(TransactionStartTime, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(coalesce(try_cast(rpad(substr(regexp_extract(TransactionStartTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
    END AS TransactionStartTime,
       PricingStrategy,
       FraudResult
FROM payments) WHERE TransactionStartTime IS NOT NULL
