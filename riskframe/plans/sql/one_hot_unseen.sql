-- One-hot fitted on the labelled extract, applied to payments; unseen levels set nothing.
WITH fit AS (SELECT TransactionId,
       coalesce(CurrencyCode, (SELECT CurrencyCode FROM labeled_transactions WHERE CurrencyCode IS NOT NULL GROUP BY CurrencyCode ORDER BY count(*) DESC, CurrencyCode LIMIT 1)) AS CurrencyCode,
       coalesce(CountryCode, (SELECT CountryCode FROM labeled_transactions WHERE CountryCode IS NOT NULL GROUP BY CountryCode ORDER BY count(*) DESC, CountryCode LIMIT 1)) AS CountryCode,
       coalesce(ProviderId, (SELECT ProviderId FROM labeled_transactions WHERE ProviderId IS NOT NULL GROUP BY ProviderId ORDER BY count(*) DESC, ProviderId LIMIT 1)) AS ProviderId,
       coalesce(ProductCategory, (SELECT ProductCategory FROM labeled_transactions WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory ORDER BY count(*) DESC, ProductCategory LIMIT 1)) AS ProductCategory,
       coalesce(ChannelId, (SELECT ChannelId FROM labeled_transactions WHERE ChannelId IS NOT NULL GROUP BY ChannelId ORDER BY count(*) DESC, ChannelId LIMIT 1)) AS ChannelId,
       coalesce(PricingStrategy, (SELECT PricingStrategy FROM labeled_transactions WHERE PricingStrategy IS NOT NULL GROUP BY PricingStrategy ORDER BY count(*) DESC, PricingStrategy LIMIT 1)) AS PricingStrategy
FROM labeled_transactions),
fl AS (SELECT TransactionId, 'CurrencyCode' AS column_name, CAST(CurrencyCode AS VARCHAR) AS value, NULL::BIGINT AS num FROM fit
    UNION ALL SELECT TransactionId, 'CountryCode' AS column_name, CAST(CountryCode AS VARCHAR) AS value, CAST(CountryCode AS BIGINT) AS num FROM fit
    UNION ALL SELECT TransactionId, 'ProviderId' AS column_name, CAST(ProviderId AS VARCHAR) AS value, NULL::BIGINT AS num FROM fit
    UNION ALL SELECT TransactionId, 'ProductCategory' AS column_name, CAST(ProductCategory AS VARCHAR) AS value, NULL::BIGINT AS num FROM fit
    UNION ALL SELECT TransactionId, 'ChannelId' AS column_name, CAST(ChannelId AS VARCHAR) AS value, NULL::BIGINT AS num FROM fit
    UNION ALL SELECT TransactionId, 'PricingStrategy' AS column_name, CAST(PricingStrategy AS VARCHAR) AS value, CAST(PricingStrategy AS BIGINT) AS num FROM fit),
first_level AS (
    SELECT column_name, CASE WHEN max(num) IS NULL THEN min(value) ELSE CAST(min(num) AS VARCHAR) END AS first
    FROM fl GROUP BY column_name
),
kept AS (SELECT DISTINCT fl.column_name, fl.value FROM fl JOIN first_level USING (column_name) WHERE fl.value <> first_level.first),
app AS (SELECT TransactionId,
       coalesce(CurrencyCode, (SELECT CurrencyCode FROM labeled_transactions WHERE CurrencyCode IS NOT NULL GROUP BY CurrencyCode ORDER BY count(*) DESC, CurrencyCode LIMIT 1)) AS CurrencyCode,
       coalesce(CountryCode, (SELECT CountryCode FROM labeled_transactions WHERE CountryCode IS NOT NULL GROUP BY CountryCode ORDER BY count(*) DESC, CountryCode LIMIT 1)) AS CountryCode,
       coalesce(ProviderId, (SELECT ProviderId FROM labeled_transactions WHERE ProviderId IS NOT NULL GROUP BY ProviderId ORDER BY count(*) DESC, ProviderId LIMIT 1)) AS ProviderId,
       coalesce(ProductCategory, (SELECT ProductCategory FROM labeled_transactions WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory ORDER BY count(*) DESC, ProductCategory LIMIT 1)) AS ProductCategory,
       coalesce(ChannelId, (SELECT ChannelId FROM labeled_transactions WHERE ChannelId IS NOT NULL GROUP BY ChannelId ORDER BY count(*) DESC, ChannelId LIMIT 1)) AS ChannelId,
       coalesce(PricingStrategy, (SELECT PricingStrategy FROM labeled_transactions WHERE PricingStrategy IS NOT NULL GROUP BY PricingStrategy ORDER BY count(*) DESC, PricingStrategy LIMIT 1)) AS PricingStrategy
FROM payments),
al AS (SELECT TransactionId, 'CurrencyCode' AS column_name, CAST(CurrencyCode AS VARCHAR) AS value, NULL::BIGINT AS num FROM app
    UNION ALL SELECT TransactionId, 'CountryCode' AS column_name, CAST(CountryCode AS VARCHAR) AS value, CAST(CountryCode AS BIGINT) AS num FROM app
    UNION ALL SELECT TransactionId, 'ProviderId' AS column_name, CAST(ProviderId AS VARCHAR) AS value, NULL::BIGINT AS num FROM app
    UNION ALL SELECT TransactionId, 'ProductCategory' AS column_name, CAST(ProductCategory AS VARCHAR) AS value, NULL::BIGINT AS num FROM app
    UNION ALL SELECT TransactionId, 'ChannelId' AS column_name, CAST(ChannelId AS VARCHAR) AS value, NULL::BIGINT AS num FROM app
    UNION ALL SELECT TransactionId, 'PricingStrategy' AS column_name, CAST(PricingStrategy AS VARCHAR) AS value, CAST(PricingStrategy AS BIGINT) AS num FROM app)
SELECT al.TransactionId, al.column_name || '_' || al.value AS feature
FROM al JOIN kept ON al.column_name = kept.column_name AND al.value = kept.value
