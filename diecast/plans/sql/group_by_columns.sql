-- Orders per customer and status.
SELECT customerNumber, status, count(*) AS orders
FROM customer_orders
GROUP BY customerNumber, status
