-- Label values of the labelled extract: rows, customers, and customers with two labels.
WITH conflicting AS (
    SELECT count(*) AS conflicting FROM (
        SELECT CustomerId FROM labeled_transactions
        WHERE CustomerId IS NOT NULL AND is_high_risk IS NOT NULL
        GROUP BY CustomerId HAVING count(DISTINCT is_high_risk) > 1)
)
SELECT is_high_risk, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT CustomerId) AS BIGINT) AS customers,
       CAST((SELECT conflicting FROM conflicting) AS BIGINT) AS conflicting
FROM labeled_transactions GROUP BY is_high_risk
