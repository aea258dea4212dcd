-- Amount and Value z-scored with the population deviation (0 counts as 1).
WITH c AS (SELECT TransactionId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CASE WHEN isnan(Value) THEN NULL ELSE Value END AS v FROM payments),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(v) AS mv, stddev_pop(v) AS sv FROM c)
SELECT TransactionId,
       (a - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS Amount_z,
       (v - mv) / CASE WHEN sv = 0 THEN 1 ELSE sv END AS Value_z
FROM c, s
