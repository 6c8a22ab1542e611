-- Orders of 2004 per month, January first.
SELECT monthname(orderDate) AS month,
       count(*) AS num_of_orders
FROM customer_orders
WHERE year(orderDate) = 2004
GROUP BY month(orderDate), monthname(orderDate)
ORDER BY month(orderDate)
