-- Invalid scoring requests, unchanged, with their errors.
WITH j AS (SELECT request_id, received_at, client_id, body AS raw_body, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body FROM predict_requests),
b AS (SELECT request_id, received_at, client_id, raw_body, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body,
             coalesce(json_type(body) = 'OBJECT', false) AS is_obj FROM j),
t AS (SELECT request_id, received_at, client_id, raw_body, is_obj,
           CASE WHEN is_obj THEN CASE WHEN isfinite((CASE WHEN json_type(body, '$.feature_1') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_1') AS DOUBLE) WHEN json_type(body, '$.feature_1') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_1'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_1')) AS DOUBLE) END END)) THEN (CASE WHEN json_type(body, '$.feature_1') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_1') AS DOUBLE) WHEN json_type(body, '$.feature_1') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_1'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_1')) AS DOUBLE) END END) END END AS feature_1,
           CASE WHEN is_obj THEN CASE WHEN isfinite((CASE WHEN json_type(body, '$.feature_2') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_2') AS DOUBLE) WHEN json_type(body, '$.feature_2') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_2'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_2')) AS DOUBLE) END END)) THEN (CASE WHEN json_type(body, '$.feature_2') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_2') AS DOUBLE) WHEN json_type(body, '$.feature_2') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_2'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_2')) AS DOUBLE) END END) END END AS feature_2,
           CASE WHEN is_obj THEN CASE WHEN isfinite((CASE WHEN json_type(body, '$.feature_3') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_3') AS DOUBLE) WHEN json_type(body, '$.feature_3') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_3'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_3')) AS DOUBLE) END END)) THEN (CASE WHEN json_type(body, '$.feature_3') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_3') AS DOUBLE) WHEN json_type(body, '$.feature_3') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_3'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_3')) AS DOUBLE) END END) END END AS feature_3,
           CASE WHEN is_obj THEN CASE WHEN isfinite((CASE WHEN json_type(body, '$.feature_4') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_4') AS DOUBLE) WHEN json_type(body, '$.feature_4') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_4'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_4')) AS DOUBLE) END END)) THEN (CASE WHEN json_type(body, '$.feature_4') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_4') AS DOUBLE) WHEN json_type(body, '$.feature_4') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_4'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_4')) AS DOUBLE) END END) END END AS feature_4,
           CASE WHEN is_obj THEN CASE WHEN isfinite((CASE WHEN json_type(body, '$.feature_5') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_5') AS DOUBLE) WHEN json_type(body, '$.feature_5') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_5'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_5')) AS DOUBLE) END END)) THEN (CASE WHEN json_type(body, '$.feature_5') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(body, '$.feature_5') AS DOUBLE) WHEN json_type(body, '$.feature_5') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.feature_5'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(body, '$.feature_5')) AS DOUBLE) END END) END END AS feature_5
      FROM b),
e AS (SELECT *, CASE WHEN is_obj THEN list_filter([CASE WHEN feature_1 IS NULL THEN 'feature_1' END, CASE WHEN feature_2 IS NULL THEN 'feature_2' END, CASE WHEN feature_3 IS NULL THEN 'feature_3' END, CASE WHEN feature_4 IS NULL THEN 'feature_4' END, CASE WHEN feature_5 IS NULL THEN 'feature_5' END], lambda x: x IS NOT NULL) ELSE ['body'] END AS errors FROM t)
SELECT request_id, received_at, client_id, raw_body AS body, errors FROM e WHERE len(errors) > 0
