-- Imputed, z-scored numeric features and drop-first one-hot features of every payment.
WITH fit_agg AS (
    SELECT CustomerId, CAST(coalesce(sum(a), 0) AS DOUBLE) AS total_transaction_amount, avg(a) AS avg_transaction_amount,
           CAST(count(a) AS DOUBLE) AS transaction_count, CAST(coalesce(stddev_samp(a), 0) AS DOUBLE) AS std_transaction_amount
    FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM payments WHERE CustomerId IS NOT NULL) GROUP BY CustomerId),
fit_t AS (SELECT *, CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_strptime(substr(TransactionStartTime, 1, 10) || ' ' || substr(TransactionStartTime, 12, 8), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(coalesce(try_cast(rpad(substr(regexp_extract(TransactionStartTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
    END AS et FROM payments),
fit AS (
    SELECT t.TransactionId, CASE WHEN isnan(t.Amount) THEN NULL ELSE t.Amount END AS Amount, CASE WHEN isnan(t.Value) THEN NULL ELSE t.Value END AS Value,
           CAST(hour(et) AS DOUBLE) AS transaction_hour, CAST(day(et) AS DOUBLE) AS transaction_day,
           CAST(month(et) AS DOUBLE) AS transaction_month, CAST(year(et) AS DOUBLE) AS transaction_year,
           g.total_transaction_amount, g.avg_transaction_amount, g.transaction_count,
           coalesce(g.std_transaction_amount, 0.0) AS std_transaction_amount,
           t.CurrencyCode, t.CountryCode, t.ProviderId, t.ProductCategory, t.ChannelId, t.PricingStrategy
    FROM fit_t t LEFT JOIN fit_agg g ON t.CustomerId = g.CustomerId),
apply_rows AS (SELECT * FROM fit),
meds AS (SELECT quantile_cont(Amount, 0.5) AS med_Amount, quantile_cont(Value, 0.5) AS med_Value, quantile_cont(transaction_hour, 0.5) AS med_transaction_hour, quantile_cont(transaction_day, 0.5) AS med_transaction_day, quantile_cont(transaction_month, 0.5) AS med_transaction_month, quantile_cont(transaction_year, 0.5) AS med_transaction_year, quantile_cont(total_transaction_amount, 0.5) AS med_total_transaction_amount, quantile_cont(avg_transaction_amount, 0.5) AS med_avg_transaction_amount, quantile_cont(transaction_count, 0.5) AS med_transaction_count, quantile_cont(std_transaction_amount, 0.5) AS med_std_transaction_amount FROM fit),
imputed AS (SELECT coalesce(Amount, med_Amount) AS Amount, coalesce(Value, med_Value) AS Value, coalesce(transaction_hour, med_transaction_hour) AS transaction_hour, coalesce(transaction_day, med_transaction_day) AS transaction_day, coalesce(transaction_month, med_transaction_month) AS transaction_month, coalesce(transaction_year, med_transaction_year) AS transaction_year, coalesce(total_transaction_amount, med_total_transaction_amount) AS total_transaction_amount, coalesce(avg_transaction_amount, med_avg_transaction_amount) AS avg_transaction_amount, coalesce(transaction_count, med_transaction_count) AS transaction_count, coalesce(std_transaction_amount, med_std_transaction_amount) AS std_transaction_amount FROM fit, meds),
stats AS (SELECT avg(Amount) AS mean_Amount, stddev_pop(Amount) AS sd_Amount, avg(Value) AS mean_Value, stddev_pop(Value) AS sd_Value, avg(transaction_hour) AS mean_transaction_hour, stddev_pop(transaction_hour) AS sd_transaction_hour, avg(transaction_day) AS mean_transaction_day, stddev_pop(transaction_day) AS sd_transaction_day, avg(transaction_month) AS mean_transaction_month, stddev_pop(transaction_month) AS sd_transaction_month, avg(transaction_year) AS mean_transaction_year, stddev_pop(transaction_year) AS sd_transaction_year, avg(total_transaction_amount) AS mean_total_transaction_amount, stddev_pop(total_transaction_amount) AS sd_total_transaction_amount, avg(avg_transaction_amount) AS mean_avg_transaction_amount, stddev_pop(avg_transaction_amount) AS sd_avg_transaction_amount, avg(transaction_count) AS mean_transaction_count, stddev_pop(transaction_count) AS sd_transaction_count, avg(std_transaction_amount) AS mean_std_transaction_amount, stddev_pop(std_transaction_amount) AS sd_std_transaction_amount FROM imputed),
modes AS (SELECT (SELECT CurrencyCode FROM fit WHERE CurrencyCode IS NOT NULL GROUP BY CurrencyCode ORDER BY count(*) DESC, CurrencyCode LIMIT 1) AS mode_CurrencyCode, (SELECT CountryCode FROM fit WHERE CountryCode IS NOT NULL GROUP BY CountryCode ORDER BY count(*) DESC, CountryCode LIMIT 1) AS mode_CountryCode, (SELECT ProviderId FROM fit WHERE ProviderId IS NOT NULL GROUP BY ProviderId ORDER BY count(*) DESC, ProviderId LIMIT 1) AS mode_ProviderId, (SELECT ProductCategory FROM fit WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory ORDER BY count(*) DESC, ProductCategory LIMIT 1) AS mode_ProductCategory, (SELECT ChannelId FROM fit WHERE ChannelId IS NOT NULL GROUP BY ChannelId ORDER BY count(*) DESC, ChannelId LIMIT 1) AS mode_ChannelId, (SELECT PricingStrategy FROM fit WHERE PricingStrategy IS NOT NULL GROUP BY PricingStrategy ORDER BY count(*) DESC, PricingStrategy LIMIT 1) AS mode_PricingStrategy),
fit_long AS (SELECT TransactionId, 'CurrencyCode' AS column_name, CAST(coalesce(CurrencyCode, mode_CurrencyCode) AS VARCHAR) AS value, NULL::BIGINT AS num FROM fit, modes
    UNION ALL SELECT TransactionId, 'CountryCode' AS column_name, CAST(coalesce(CountryCode, mode_CountryCode) AS VARCHAR) AS value, CAST(coalesce(CountryCode, mode_CountryCode) AS BIGINT) AS num FROM fit, modes
    UNION ALL SELECT TransactionId, 'ProviderId' AS column_name, CAST(coalesce(ProviderId, mode_ProviderId) AS VARCHAR) AS value, NULL::BIGINT AS num FROM fit, modes
    UNION ALL SELECT TransactionId, 'ProductCategory' AS column_name, CAST(coalesce(ProductCategory, mode_ProductCategory) AS VARCHAR) AS value, NULL::BIGINT AS num FROM fit, modes
    UNION ALL SELECT TransactionId, 'ChannelId' AS column_name, CAST(coalesce(ChannelId, mode_ChannelId) AS VARCHAR) AS value, NULL::BIGINT AS num FROM fit, modes
    UNION ALL SELECT TransactionId, 'PricingStrategy' AS column_name, CAST(coalesce(PricingStrategy, mode_PricingStrategy) AS VARCHAR) AS value, CAST(coalesce(PricingStrategy, mode_PricingStrategy) AS BIGINT) AS num FROM fit, modes),
firsts AS (SELECT column_name, CASE WHEN max(num) IS NULL THEN min(value) ELSE CAST(min(num) AS VARCHAR) END AS first
           FROM fit_long GROUP BY column_name),
kept AS (SELECT DISTINCT l.column_name, l.value FROM fit_long l JOIN firsts f USING (column_name) WHERE l.value <> f.first),
apply_long AS (SELECT TransactionId, 'CurrencyCode' AS column_name, CAST(coalesce(CurrencyCode, mode_CurrencyCode) AS VARCHAR) AS value, NULL::BIGINT AS num FROM apply_rows, modes
    UNION ALL SELECT TransactionId, 'CountryCode' AS column_name, CAST(coalesce(CountryCode, mode_CountryCode) AS VARCHAR) AS value, CAST(coalesce(CountryCode, mode_CountryCode) AS BIGINT) AS num FROM apply_rows, modes
    UNION ALL SELECT TransactionId, 'ProviderId' AS column_name, CAST(coalesce(ProviderId, mode_ProviderId) AS VARCHAR) AS value, NULL::BIGINT AS num FROM apply_rows, modes
    UNION ALL SELECT TransactionId, 'ProductCategory' AS column_name, CAST(coalesce(ProductCategory, mode_ProductCategory) AS VARCHAR) AS value, NULL::BIGINT AS num FROM apply_rows, modes
    UNION ALL SELECT TransactionId, 'ChannelId' AS column_name, CAST(coalesce(ChannelId, mode_ChannelId) AS VARCHAR) AS value, NULL::BIGINT AS num FROM apply_rows, modes
    UNION ALL SELECT TransactionId, 'PricingStrategy' AS column_name, CAST(coalesce(PricingStrategy, mode_PricingStrategy) AS VARCHAR) AS value, CAST(coalesce(PricingStrategy, mode_PricingStrategy) AS BIGINT) AS num FROM apply_rows, modes)
SELECT TransactionId, 'Amount' AS feature, (coalesce(a.Amount, med_Amount) - mean_Amount) / CASE WHEN sd_Amount = 0 THEN 1 ELSE sd_Amount END AS value FROM apply_rows a, meds, stats
    UNION ALL SELECT TransactionId, 'Value' AS feature, (coalesce(a.Value, med_Value) - mean_Value) / CASE WHEN sd_Value = 0 THEN 1 ELSE sd_Value END AS value FROM apply_rows a, meds, stats
    UNION ALL SELECT TransactionId, 'transaction_hour' AS feature, (coalesce(a.transaction_hour, med_transaction_hour) - mean_transaction_hour) / CASE WHEN sd_transaction_hour = 0 THEN 1 ELSE sd_transaction_hour END AS value FROM apply_rows a, meds, stats
    UNION ALL SELECT TransactionId, 'transaction_day' AS feature, (coalesce(a.transaction_day, med_transaction_day) - mean_transaction_day) / CASE WHEN sd_transaction_day = 0 THEN 1 ELSE sd_transaction_day END AS value FROM apply_rows a, meds, stats
    UNION ALL SELECT TransactionId, 'transaction_month' AS feature, (coalesce(a.transaction_month, med_transaction_month) - mean_transaction_month) / CASE WHEN sd_transaction_month = 0 THEN 1 ELSE sd_transaction_month END AS value FROM apply_rows a, meds, stats
    UNION ALL SELECT TransactionId, 'transaction_year' AS feature, (coalesce(a.transaction_year, med_transaction_year) - mean_transaction_year) / CASE WHEN sd_transaction_year = 0 THEN 1 ELSE sd_transaction_year END AS value FROM apply_rows a, meds, stats
    UNION ALL SELECT TransactionId, 'total_transaction_amount' AS feature, (coalesce(a.total_transaction_amount, med_total_transaction_amount) - mean_total_transaction_amount) / CASE WHEN sd_total_transaction_amount = 0 THEN 1 ELSE sd_total_transaction_amount END AS value FROM apply_rows a, meds, stats
    UNION ALL SELECT TransactionId, 'avg_transaction_amount' AS feature, (coalesce(a.avg_transaction_amount, med_avg_transaction_amount) - mean_avg_transaction_amount) / CASE WHEN sd_avg_transaction_amount = 0 THEN 1 ELSE sd_avg_transaction_amount END AS value FROM apply_rows a, meds, stats
    UNION ALL SELECT TransactionId, 'transaction_count' AS feature, (coalesce(a.transaction_count, med_transaction_count) - mean_transaction_count) / CASE WHEN sd_transaction_count = 0 THEN 1 ELSE sd_transaction_count END AS value FROM apply_rows a, meds, stats
    UNION ALL SELECT TransactionId, 'std_transaction_amount' AS feature, (coalesce(a.std_transaction_amount, med_std_transaction_amount) - mean_std_transaction_amount) / CASE WHEN sd_std_transaction_amount = 0 THEN 1 ELSE sd_std_transaction_amount END AS value FROM apply_rows a, meds, stats
UNION ALL
SELECT a.TransactionId, k.column_name || '_' || k.value AS feature, CAST(a.value = k.value AS DOUBLE) AS value
FROM apply_long a JOIN kept k ON a.column_name = k.column_name
