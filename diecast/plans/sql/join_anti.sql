-- Full rows of employees who are nobody's sales rep.
SELECT e.*
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.salesRepEmployeeNumber = e.employeeNumber)
