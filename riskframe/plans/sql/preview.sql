-- The five payments with the smallest TransactionId.
SELECT * FROM payments ORDER BY TransactionId LIMIT 5
