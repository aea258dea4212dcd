-- Set one-hot features: mode-filled values other than each column's first sorted level.
WITH f AS (SELECT TransactionId,
       coalesce(CurrencyCode, (SELECT CurrencyCode FROM payments WHERE CurrencyCode IS NOT NULL GROUP BY CurrencyCode ORDER BY count(*) DESC, CurrencyCode LIMIT 1)) AS CurrencyCode,
       coalesce(CountryCode, (SELECT CountryCode FROM payments WHERE CountryCode IS NOT NULL GROUP BY CountryCode ORDER BY count(*) DESC, CountryCode LIMIT 1)) AS CountryCode,
       coalesce(ProviderId, (SELECT ProviderId FROM payments WHERE ProviderId IS NOT NULL GROUP BY ProviderId ORDER BY count(*) DESC, ProviderId LIMIT 1)) AS ProviderId,
       coalesce(ProductCategory, (SELECT ProductCategory FROM payments WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory ORDER BY count(*) DESC, ProductCategory LIMIT 1)) AS ProductCategory,
       coalesce(ChannelId, (SELECT ChannelId FROM payments WHERE ChannelId IS NOT NULL GROUP BY ChannelId ORDER BY count(*) DESC, ChannelId LIMIT 1)) AS ChannelId,
       coalesce(PricingStrategy, (SELECT PricingStrategy FROM payments WHERE PricingStrategy IS NOT NULL GROUP BY PricingStrategy ORDER BY count(*) DESC, PricingStrategy LIMIT 1)) AS PricingStrategy
FROM payments),
l AS (SELECT TransactionId, 'CurrencyCode' AS column_name, CAST(CurrencyCode AS VARCHAR) AS value, NULL::BIGINT AS num FROM f
    UNION ALL SELECT TransactionId, 'CountryCode' AS column_name, CAST(CountryCode AS VARCHAR) AS value, CAST(CountryCode AS BIGINT) AS num FROM f
    UNION ALL SELECT TransactionId, 'ProviderId' AS column_name, CAST(ProviderId AS VARCHAR) AS value, NULL::BIGINT AS num FROM f
    UNION ALL SELECT TransactionId, 'ProductCategory' AS column_name, CAST(ProductCategory AS VARCHAR) AS value, NULL::BIGINT AS num FROM f
    UNION ALL SELECT TransactionId, 'ChannelId' AS column_name, CAST(ChannelId AS VARCHAR) AS value, NULL::BIGINT AS num FROM f
    UNION ALL SELECT TransactionId, 'PricingStrategy' AS column_name, CAST(PricingStrategy AS VARCHAR) AS value, CAST(PricingStrategy AS BIGINT) AS num FROM f),
first_level AS (
    SELECT column_name, CASE WHEN max(num) IS NULL THEN min(value) ELSE CAST(min(num) AS VARCHAR) END AS first
    FROM l GROUP BY column_name
)
SELECT l.TransactionId, l.column_name || '_' || l.value AS feature
FROM l JOIN first_level USING (column_name)
WHERE l.value <> first_level.first
