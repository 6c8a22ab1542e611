-- Customers with exactly two orders.
SELECT customerNumber, count(*) AS orders
FROM customer_orders
GROUP BY customerNumber
HAVING count(*) = 2
