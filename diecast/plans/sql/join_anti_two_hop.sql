-- Employees whose customers made no dated payment between them.
WITH dated AS (
  SELECT salesRepEmployeeNumber AS rep, count(paymentDate) AS n
  FROM payments INNER JOIN customers USING (customerNumber)
  GROUP BY salesRepEmployeeNumber
)
SELECT employees.*
FROM employees LEFT JOIN dated ON rep = employeeNumber
WHERE coalesce(n, 0) = 0
