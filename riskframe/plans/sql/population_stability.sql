-- Population stability index of each feature of payments against the labelled extract.
WITH rows AS (
    SELECT 'e' AS side, CurrencyCode, CountryCode, ProviderId, ProductCategory, ChannelId, PricingStrategy, Amount, Value FROM labeled_transactions
    UNION ALL
    SELECT 'a', CurrencyCode, CountryCode, ProviderId, ProductCategory, ChannelId, PricingStrategy, Amount, Value FROM payments),
numbers AS (
    SELECT side, 'Amount' AS column_name, CASE WHEN NOT isnan(Amount) THEN Amount END AS v FROM rows
    UNION ALL SELECT side, 'Value', CASE WHEN NOT isnan(Value) THEN Value END FROM rows),
ranked AS (
    SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS r, count(*) OVER (PARTITION BY column_name) AS n
    FROM numbers WHERE side = 'e' AND v IS NOT NULL),
edges AS (
    SELECT column_name, list(DISTINCT v) AS cuts FROM ranked, range(1, 10) AS tenth(i)
    WHERE r * 10 >= i * n AND (r - 1) * 10 < i * n GROUP BY column_name),
levels AS (
    SELECT side, column_name, CASE WHEN v IS NOT NULL THEN CAST(len(list_filter(cuts, lambda c: c < v)) AS VARCHAR) END AS level
    FROM numbers JOIN edges USING (column_name)
    UNION ALL SELECT side, 'CurrencyCode', CurrencyCode FROM rows
    UNION ALL SELECT side, 'CountryCode', CAST(CountryCode AS VARCHAR) FROM rows
    UNION ALL SELECT side, 'ProviderId', ProviderId FROM rows
    UNION ALL SELECT side, 'ProductCategory', ProductCategory FROM rows
    UNION ALL SELECT side, 'ChannelId', ChannelId FROM rows
    UNION ALL SELECT side, 'PricingStrategy', CAST(PricingStrategy AS VARCHAR) FROM rows),
counts AS (
    SELECT column_name, level, count(*) FILTER (side = 'e') AS e, count(*) FILTER (side = 'a') AS a FROM levels GROUP BY ALL),
shares AS (
    SELECT column_name, e AS seen, (e + 0.5) / sum(e + 0.5) OVER (PARTITION BY column_name) AS e,
           (a + 0.5) / sum(a + 0.5) OVER (PARTITION BY column_name) AS a FROM counts)
SELECT column_name, count(*) AS n_levels, count(*) FILTER (seen = 0) AS new_levels, sum((a - e) * ln(a / e)) AS psi
FROM shares GROUP BY column_name
