-- Every employee with their boss's last name.
SELECT e.employeeNumber, e.reportsTo, b.lastName AS bossLastName
FROM employees e
LEFT JOIN employees b ON e.reportsTo = b.employeeNumber
