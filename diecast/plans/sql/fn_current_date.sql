-- Orders dated before today.
SELECT count(*) AS orders FROM customer_orders WHERE orderDate < current_date
