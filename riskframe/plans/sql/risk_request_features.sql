-- Valid risk requests with their customer's amount aggregates over payments.
WITH v AS (
WITH j AS (SELECT request_id, body AS raw_body, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body FROM risk_requests),
b AS (SELECT request_id, raw_body, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body,
             coalesce(json_type(body) = 'OBJECT', false) AS is_obj FROM j),
t AS (SELECT request_id, raw_body, is_obj,
           CASE WHEN is_obj THEN CASE WHEN json_type(body, '$.CustomerId') = 'VARCHAR' THEN json_extract_string(body, '$.CustomerId') END END AS CustomerId,
           CASE WHEN is_obj THEN CASE WHEN isfinite((CASE WHEN json_type(body, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.Amount') AS DOUBLE) WHEN json_type(body, '$.Amount') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.Amount'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.Amount')) AS DOUBLE) END END)) THEN (CASE WHEN json_type(body, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.Amount') AS DOUBLE) WHEN json_type(body, '$.Amount') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.Amount'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.Amount')) AS DOUBLE) END END) END END AS Amount,
           CASE WHEN is_obj THEN CASE WHEN isfinite((CASE WHEN json_type(body, '$.Value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.Value') AS DOUBLE) WHEN json_type(body, '$.Value') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.Value'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.Value')) AS DOUBLE) END END)) THEN (CASE WHEN json_type(body, '$.Value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.Value') AS DOUBLE) WHEN json_type(body, '$.Value') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.Value'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.Value')) AS DOUBLE) END END) END END AS Value,
           CASE WHEN is_obj THEN CASE WHEN json_type(body, '$.CurrencyCode') = 'VARCHAR' THEN json_extract_string(body, '$.CurrencyCode') END END AS CurrencyCode,
           CASE WHEN is_obj THEN coalesce(CASE WHEN json_type(body, '$.CountryCode') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND isfinite(CAST(json_extract(body, '$.CountryCode') AS DOUBLE)) AND CAST(json_extract(body, '$.CountryCode') AS DOUBLE) = floor(CAST(json_extract(body, '$.CountryCode') AS DOUBLE)) THEN TRY_CAST(CAST(json_extract(body, '$.CountryCode') AS DOUBLE) AS INTEGER) END, CASE WHEN json_type(body, '$.CountryCode') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.CountryCode'), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.CountryCode')) AS INTEGER) END) END AS CountryCode,
           CASE WHEN is_obj THEN CASE WHEN json_type(body, '$.ProviderId') = 'VARCHAR' THEN json_extract_string(body, '$.ProviderId') END END AS ProviderId,
           CASE WHEN is_obj THEN CASE WHEN json_type(body, '$.ProductCategory') = 'VARCHAR' THEN json_extract_string(body, '$.ProductCategory') END END AS ProductCategory,
           CASE WHEN is_obj THEN CASE WHEN json_type(body, '$.ChannelId') = 'VARCHAR' THEN json_extract_string(body, '$.ChannelId') END END AS ChannelId,
           CASE WHEN is_obj THEN coalesce(CASE WHEN json_type(body, '$.PricingStrategy') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND isfinite(CAST(json_extract(body, '$.PricingStrategy') AS DOUBLE)) AND CAST(json_extract(body, '$.PricingStrategy') AS DOUBLE) = floor(CAST(json_extract(body, '$.PricingStrategy') AS DOUBLE)) THEN TRY_CAST(CAST(json_extract(body, '$.PricingStrategy') AS DOUBLE) AS INTEGER) END, CASE WHEN json_type(body, '$.PricingStrategy') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.PricingStrategy'), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.PricingStrategy')) AS INTEGER) END) END AS PricingStrategy
      FROM b),
e AS (SELECT *, CASE WHEN is_obj THEN list_filter([CASE WHEN CustomerId IS NULL THEN 'CustomerId' END, CASE WHEN Amount IS NULL THEN 'Amount' END, CASE WHEN Value IS NULL THEN 'Value' END, CASE WHEN CurrencyCode IS NULL THEN 'CurrencyCode' END, CASE WHEN CountryCode IS NULL THEN 'CountryCode' END, CASE WHEN ProviderId IS NULL THEN 'ProviderId' END, CASE WHEN ProductCategory IS NULL THEN 'ProductCategory' END, CASE WHEN ChannelId IS NULL THEN 'ChannelId' END, CASE WHEN PricingStrategy IS NULL THEN 'PricingStrategy' END], lambda x: x IS NOT NULL) ELSE ['body'] END AS errors FROM t)
SELECT request_id, len(errors) = 0 AS valid, errors, CustomerId, Amount, Value, CurrencyCode, CountryCode, ProviderId, ProductCategory, ChannelId, PricingStrategy FROM e
),
agg AS (
    SELECT CustomerId, CAST(coalesce(sum(a), 0) AS DOUBLE) AS total_transaction_amount, avg(a) AS avg_transaction_amount,
           CAST(count(a) AS BIGINT) AS transaction_count, CAST(coalesce(stddev_samp(a), 0) AS DOUBLE) AS std_transaction_amount
    FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM payments WHERE CustomerId IS NOT NULL) GROUP BY CustomerId)
SELECT v.request_id, v.CustomerId, v.Amount, v.Value, v.CurrencyCode, v.CountryCode, v.ProviderId, v.ProductCategory,
       v.ChannelId, v.PricingStrategy, g.total_transaction_amount, g.avg_transaction_amount, g.transaction_count,
       coalesce(g.std_transaction_amount, 0.0) AS std_transaction_amount
FROM v LEFT JOIN agg g ON v.CustomerId = g.CustomerId
WHERE v.valid
