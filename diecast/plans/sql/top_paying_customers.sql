-- The ten customers who paid the most in total, each check once; ties to the lower customer number.
SELECT c.customerNumber,
       c.customerName,
       CAST(sum(p.amount) AS DECIMAL(20, 2)) AS total_money
FROM (SELECT customerNumber, checkNumber, max(amount) AS amount
      FROM payments GROUP BY customerNumber, checkNumber) p
JOIN customers c ON p.customerNumber = c.customerNumber
WHERE p.amount IS NOT NULL
GROUP BY c.customerNumber, c.customerName
ORDER BY total_money DESC, c.customerNumber
LIMIT 10
