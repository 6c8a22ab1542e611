-- Each order's month name.
SELECT orderNumber, monthname(orderDate) AS month FROM customer_orders
