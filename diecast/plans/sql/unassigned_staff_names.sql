-- Office city and full name of employees in Japan who are nobody's sales rep.
SELECT o.city AS department,
       e.firstName || ' ' || e.lastName AS employee_name
FROM employees e
JOIN offices o ON e.officeCode = o.officeCode
WHERE lower(strip_accents(o.country)) = 'japan'
  AND NOT EXISTS (SELECT 1 FROM customers c
                  WHERE c.salesRepEmployeeNumber = e.employeeNumber)
