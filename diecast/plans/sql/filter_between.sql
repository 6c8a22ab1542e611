-- Orders of May 2004, both ends included.
SELECT * FROM customer_orders
WHERE orderDate BETWEEN DATE '2004-05-01' AND DATE '2004-05-31'
