-- Full rows of employees in USA offices who are nobody's sales rep.
SELECT e.*
FROM employees e
WHERE e.officeCode IN (SELECT officeCode FROM offices
                       WHERE lower(strip_accents(country)) = 'usa')
  AND e.employeeNumber NOT IN (SELECT salesRepEmployeeNumber FROM customers
                               WHERE salesRepEmployeeNumber IS NOT NULL)
