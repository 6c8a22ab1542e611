-- Employees who are nobody's sales rep, as a left join and an IS NULL test.
SELECT e.employeeNumber, e.firstName, e.lastName
FROM employees e
LEFT JOIN customers c ON e.employeeNumber = c.salesRepEmployeeNumber
WHERE c.customerNumber IS NULL
