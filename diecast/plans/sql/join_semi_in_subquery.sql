-- Employees with exactly five customers.
SELECT e.*
FROM employees e
WHERE e.employeeNumber IN (SELECT salesRepEmployeeNumber
                           FROM customers
                           GROUP BY salesRepEmployeeNumber
                           HAVING count(*) = 5)
