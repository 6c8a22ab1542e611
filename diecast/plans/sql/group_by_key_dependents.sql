-- Employees per office code, with the office's city.
SELECT o.officeCode, o.city, count(DISTINCT e.employeeNumber) AS employees
FROM offices o
JOIN employees e ON o.officeCode = e.officeCode
GROUP BY o.officeCode, o.city
