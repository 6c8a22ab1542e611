-- Customers with a credit limit above 80000.
SELECT * FROM customers WHERE creditLimit > 80000
