-- Payments received per customer.
SELECT customerNumber, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_money
FROM payments
GROUP BY customerNumber
