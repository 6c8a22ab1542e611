-- Every employee with each of their customers, or NULL.
SELECT e.employeeNumber, c.customerNumber
FROM employees e
LEFT JOIN customers c ON e.employeeNumber = c.salesRepEmployeeNumber
