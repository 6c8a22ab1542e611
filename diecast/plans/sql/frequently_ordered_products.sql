-- Products in more than 50 distinct orders, most ordered first.
SELECT p.productName AS name,
       p.productCode AS code,
       c.n AS num_of_orders
FROM products p
JOIN (SELECT productCode, count(DISTINCT orderNumber) AS n
      FROM orderdetails
      GROUP BY productCode) c
  ON c.productCode = p.productCode
WHERE c.n > 50
ORDER BY num_of_orders DESC
