-- Information Value per categorical column.
WITH l AS (SELECT * FROM labeled_transactions WHERE is_high_risk IS NOT NULL),
s AS (SELECT TransactionId, 'CurrencyCode' AS column_name, CAST(CurrencyCode AS VARCHAR) AS value, is_high_risk AS y FROM l
    UNION ALL SELECT TransactionId, 'CountryCode' AS column_name, CAST(CountryCode AS VARCHAR) AS value, is_high_risk AS y FROM l
    UNION ALL SELECT TransactionId, 'ProviderId' AS column_name, CAST(ProviderId AS VARCHAR) AS value, is_high_risk AS y FROM l
    UNION ALL SELECT TransactionId, 'ProductCategory' AS column_name, CAST(ProductCategory AS VARCHAR) AS value, is_high_risk AS y FROM l
    UNION ALL SELECT TransactionId, 'ChannelId' AS column_name, CAST(ChannelId AS VARCHAR) AS value, is_high_risk AS y FROM l
    UNION ALL SELECT TransactionId, 'PricingStrategy' AS column_name, CAST(PricingStrategy AS VARCHAR) AS value, is_high_risk AS y FROM l),
cells AS (SELECT column_name, value, count(*) FILTER (WHERE y = 0) AS good, count(*) FILTER (WHERE y = 1) AS bad
          FROM s GROUP BY column_name, value),
tot AS (SELECT column_name, sum(good + 0.5) AS tg, sum(bad + 0.5) AS tb, count(*) AS n_levels FROM cells GROUP BY column_name),
w AS (SELECT c.column_name, c.value, c.good, c.bad, (c.good + 0.5) / t.tg AS gs, (c.bad + 0.5) / t.tb AS bs,
             ln(((c.good + 0.5) / t.tg) / ((c.bad + 0.5) / t.tb)) AS woe, t.n_levels
      FROM cells c JOIN tot t USING (column_name))
SELECT column_name, CAST(count(*) AS BIGINT) AS n_levels, sum((gs - bs) * woe) AS iv FROM w GROUP BY column_name
