-- Employees of office 6 none of whose customers made a dated payment.
SELECT e.*
FROM employees e
WHERE TRY_CAST(e.officeCode AS DOUBLE) = 6
  AND NOT EXISTS (SELECT 1
                  FROM customers c
                  JOIN payments p ON p.customerNumber = c.customerNumber
                  WHERE c.salesRepEmployeeNumber = e.employeeNumber
                    AND p.paymentDate IS NOT NULL)
