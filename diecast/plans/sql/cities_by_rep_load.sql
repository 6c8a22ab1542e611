-- Office cities with an employee who has exactly five customers.
SELECT min(o.city) AS office_city
FROM offices o
WHERE o.officeCode IN (
    SELECT e.officeCode
    FROM employees e
    WHERE e.employeeNumber IN (SELECT salesRepEmployeeNumber
                               FROM customers
                               GROUP BY salesRepEmployeeNumber
                               HAVING count(*) = 5))
GROUP BY lower(strip_accents(o.city))
