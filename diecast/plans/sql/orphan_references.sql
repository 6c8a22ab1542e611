-- Child rows and orphaned child rows of each many-to-one reference.
SELECT 'employees.officeCode' AS child,
       'offices.officeCode' AS parent,
       count(x.officeCode) AS referencing_rows,
       count(x.officeCode) FILTER (WHERE x.officeCode NOT IN (SELECT officeCode FROM offices WHERE officeCode IS NOT NULL)) AS orphan_rows
FROM employees x
UNION ALL
SELECT 'employees.reportsTo' AS child,
       'employees.employeeNumber' AS parent,
       count(x.reportsTo) AS referencing_rows,
       count(x.reportsTo) FILTER (WHERE x.reportsTo NOT IN (SELECT employeeNumber FROM employees WHERE employeeNumber IS NOT NULL)) AS orphan_rows
FROM employees x
UNION ALL
SELECT 'customers.salesRepEmployeeNumber' AS child,
       'employees.employeeNumber' AS parent,
       count(x.salesRepEmployeeNumber) AS referencing_rows,
       count(x.salesRepEmployeeNumber) FILTER (WHERE x.salesRepEmployeeNumber NOT IN (SELECT employeeNumber FROM employees WHERE employeeNumber IS NOT NULL)) AS orphan_rows
FROM customers x
UNION ALL
SELECT 'payments.customerNumber' AS child,
       'customers.customerNumber' AS parent,
       count(x.customerNumber) AS referencing_rows,
       count(x.customerNumber) FILTER (WHERE x.customerNumber NOT IN (SELECT customerNumber FROM customers WHERE customerNumber IS NOT NULL)) AS orphan_rows
FROM payments x
UNION ALL
SELECT 'customer_orders.customerNumber' AS child,
       'customers.customerNumber' AS parent,
       count(x.customerNumber) AS referencing_rows,
       count(x.customerNumber) FILTER (WHERE x.customerNumber NOT IN (SELECT customerNumber FROM customers WHERE customerNumber IS NOT NULL)) AS orphan_rows
FROM customer_orders x
UNION ALL
SELECT 'orderdetails.orderNumber' AS child,
       'customer_orders.orderNumber' AS parent,
       count(x.orderNumber) AS referencing_rows,
       count(x.orderNumber) FILTER (WHERE x.orderNumber NOT IN (SELECT orderNumber FROM customer_orders WHERE orderNumber IS NOT NULL)) AS orphan_rows
FROM orderdetails x
UNION ALL
SELECT 'orderdetails.productCode' AS child,
       'products.productCode' AS parent,
       count(x.productCode) AS referencing_rows,
       count(x.productCode) FILTER (WHERE x.productCode NOT IN (SELECT productCode FROM products WHERE productCode IS NOT NULL)) AS orphan_rows
FROM orderdetails x
UNION ALL
SELECT 'products.productLine' AS child,
       'productlines.productLine' AS parent,
       count(x.productLine) AS referencing_rows,
       count(x.productLine) FILTER (WHERE x.productLine NOT IN (SELECT productLine FROM productlines WHERE productLine IS NOT NULL)) AS orphan_rows
FROM products x
