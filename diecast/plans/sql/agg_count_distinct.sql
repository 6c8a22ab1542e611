-- Distinct orders per product.
SELECT productCode, count(DISTINCT orderNumber) AS orders
FROM orderdetails
GROUP BY productCode
