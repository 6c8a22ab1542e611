-- Each order's month number.
SELECT orderNumber, month(orderDate) AS month FROM customer_orders
