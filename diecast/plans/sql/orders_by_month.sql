-- Orders per calendar month, all years pooled, January first.
SELECT monthname(orderDate) AS month,
       count(*) AS num_of_orders
FROM customer_orders
GROUP BY month(orderDate), monthname(orderDate)
ORDER BY month(orderDate) NULLS FIRST
