-- Order lines with their product's name.
SELECT od.orderNumber, od.productCode, p.productName
FROM orderdetails od
JOIN products p ON od.productCode = p.productCode
