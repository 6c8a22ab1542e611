-- Japanese customers who ordered Classic Cars, with their rep; each triple once.
WITH triples AS (
    SELECT DISTINCT c.customerName, e.firstName, e.lastName
    FROM customers c
    JOIN employees e ON c.salesRepEmployeeNumber = e.employeeNumber
    WHERE lower(strip_accents(c.country)) = 'japan'
      AND c.customerNumber IN (
          SELECT o.customerNumber
          FROM customer_orders o
          JOIN orderdetails od ON o.orderNumber = od.orderNumber
          JOIN products p ON od.productCode = p.productCode
          WHERE lower(strip_accents(p.productLine)) = 'classic cars')
),
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY lower(strip_accents(customerName)),
                            lower(strip_accents(firstName)),
                            lower(strip_accents(lastName))
               ORDER BY customerName, firstName, lastName) AS rn
    FROM triples
)
SELECT customerName, firstName, lastName FROM ranked WHERE rn = 1
