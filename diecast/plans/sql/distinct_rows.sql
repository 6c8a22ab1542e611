-- Distinct (customer, status) pairs of the orders.
SELECT DISTINCT customerNumber, status FROM customer_orders
