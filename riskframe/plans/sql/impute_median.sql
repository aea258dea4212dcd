-- Amount and Value with gaps filled by the interpolated median.
WITH c AS (SELECT TransactionId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CASE WHEN isnan(Value) THEN NULL ELSE Value END AS v FROM payments),
m AS (SELECT quantile_cont(a, 0.5) AS ma, quantile_cont(v, 0.5) AS mv FROM c)
SELECT TransactionId, coalesce(a, ma) AS Amount, coalesce(v, mv) AS Value FROM c, m
