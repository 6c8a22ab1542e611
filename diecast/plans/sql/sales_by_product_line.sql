-- Order lines (copies counted once), units and revenue per product line and order year.
WITH lines AS (SELECT DISTINCT * FROM orderdetails)
SELECT p.productLine AS product_line,
       year(o.orderDate) AS year,
       count(*) AS order_lines,
       CAST(sum(l.quantityOrdered) AS BIGINT) AS units,
       CAST(sum(l.quantityOrdered * l.priceEach) AS DECIMAL(20, 2)) AS revenue
FROM lines l
JOIN customer_orders o ON l.orderNumber = o.orderNumber
JOIN products p ON l.productCode = p.productCode
GROUP BY p.productLine, year(o.orderDate)
