-- Categorical gaps filled with the most frequent value (ties: smallest).
SELECT TransactionId,
       coalesce(CurrencyCode, (SELECT CurrencyCode FROM payments WHERE CurrencyCode IS NOT NULL GROUP BY CurrencyCode ORDER BY count(*) DESC, CurrencyCode LIMIT 1)) AS CurrencyCode,
       coalesce(ProviderId, (SELECT ProviderId FROM payments WHERE ProviderId IS NOT NULL GROUP BY ProviderId ORDER BY count(*) DESC, ProviderId LIMIT 1)) AS ProviderId,
       coalesce(ProductCategory, (SELECT ProductCategory FROM payments WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory ORDER BY count(*) DESC, ProductCategory LIMIT 1)) AS ProductCategory,
       coalesce(ChannelId, (SELECT ChannelId FROM payments WHERE ChannelId IS NOT NULL GROUP BY ChannelId ORDER BY count(*) DESC, ChannelId LIMIT 1)) AS ChannelId
FROM payments
