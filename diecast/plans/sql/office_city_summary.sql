-- Per office city: staff, customers served through their rep, and payments received.
WITH office_key AS (
    SELECT officeCode,
           min(city) OVER (PARTITION BY lower(strip_accents(city))) AS office
    FROM offices
),
staff AS (
    SELECT e.employeeNumber, k.office
    FROM employees e JOIN office_key k ON e.officeCode = k.officeCode
),
served AS (
    SELECT c.customerNumber, s.office
    FROM customers c JOIN staff s ON c.salesRepEmployeeNumber = s.employeeNumber
),
money AS (
    SELECT s.office, sum(p.amount) AS total
    FROM payments p JOIN served s ON p.customerNumber = s.customerNumber
    GROUP BY s.office
)
SELECT k.office,
       (SELECT count(DISTINCT employeeNumber) FROM staff s WHERE s.office = k.office)
           AS num_employees,
       (SELECT count(DISTINCT customerNumber) FROM served v WHERE v.office = k.office)
           AS num_customers,
       CAST(m.total AS DECIMAL(20, 2)) AS total_money
FROM (SELECT DISTINCT office FROM office_key) k
LEFT JOIN money m ON m.office = k.office
