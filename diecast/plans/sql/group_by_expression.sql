-- Orders per calendar month number.
SELECT month(orderDate) AS month, count(*) AS orders
FROM customer_orders
GROUP BY month(orderDate)
