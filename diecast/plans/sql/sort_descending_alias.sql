-- Customers by number of orders, most first.
SELECT customerNumber, count(*) AS num_of_orders
FROM customer_orders
GROUP BY customerNumber
ORDER BY num_of_orders DESC
