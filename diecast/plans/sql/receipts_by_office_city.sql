-- Payments received per office city through each customer's rep, largest first.
WITH office_key AS (
    SELECT officeCode,
           min(city) OVER (PARTITION BY lower(strip_accents(city))) AS office
    FROM offices
)
SELECT k.office,
       CAST(sum(p.amount) AS DECIMAL(20, 2)) AS total_money
FROM payments p
JOIN customers c ON p.customerNumber = c.customerNumber
JOIN employees e ON c.salesRepEmployeeNumber = e.employeeNumber
JOIN office_key k ON e.officeCode = k.officeCode
GROUP BY k.office
ORDER BY total_money DESC
