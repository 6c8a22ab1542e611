-- Payments by date, NULL dates first.
SELECT customerNumber, checkNumber, paymentDate
FROM payments
ORDER BY paymentDate NULLS FIRST
