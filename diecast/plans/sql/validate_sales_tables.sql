-- Size, missing keys, repeated keys and repeated rows of each sales table.
SELECT 'offices' AS table_name,
       (SELECT count(*) FROM offices) AS row_count,
       (SELECT count(*) FROM offices WHERE officeCode IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT)
        FROM (SELECT count(*) AS n FROM offices WHERE officeCode IS NOT NULL
              GROUP BY officeCode HAVING count(*) >= 2)) AS duplicate_key_rows,
       (SELECT count(*) FROM offices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offices)) AS repeated_rows
UNION ALL
SELECT 'productlines' AS table_name,
       (SELECT count(*) FROM productlines) AS row_count,
       (SELECT count(*) FROM productlines WHERE productLine IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT)
        FROM (SELECT count(*) AS n FROM productlines WHERE productLine IS NOT NULL
              GROUP BY productLine HAVING count(*) >= 2)) AS duplicate_key_rows,
       (SELECT count(*) FROM productlines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM productlines)) AS repeated_rows
UNION ALL
SELECT 'employees' AS table_name,
       (SELECT count(*) FROM employees) AS row_count,
       (SELECT count(*) FROM employees WHERE employeeNumber IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT)
        FROM (SELECT count(*) AS n FROM employees WHERE employeeNumber IS NOT NULL
              GROUP BY employeeNumber HAVING count(*) >= 2)) AS duplicate_key_rows,
       (SELECT count(*) FROM employees) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)) AS repeated_rows
UNION ALL
SELECT 'customers' AS table_name,
       (SELECT count(*) FROM customers) AS row_count,
       (SELECT count(*) FROM customers WHERE customerNumber IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT)
        FROM (SELECT count(*) AS n FROM customers WHERE customerNumber IS NOT NULL
              GROUP BY customerNumber HAVING count(*) >= 2)) AS duplicate_key_rows,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows
UNION ALL
SELECT 'products' AS table_name,
       (SELECT count(*) FROM products) AS row_count,
       (SELECT count(*) FROM products WHERE productCode IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT)
        FROM (SELECT count(*) AS n FROM products WHERE productCode IS NOT NULL
              GROUP BY productCode HAVING count(*) >= 2)) AS duplicate_key_rows,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows
UNION ALL
SELECT 'customer_orders' AS table_name,
       (SELECT count(*) FROM customer_orders) AS row_count,
       (SELECT count(*) FROM customer_orders WHERE orderNumber IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT)
        FROM (SELECT count(*) AS n FROM customer_orders WHERE orderNumber IS NOT NULL
              GROUP BY orderNumber HAVING count(*) >= 2)) AS duplicate_key_rows,
       (SELECT count(*) FROM customer_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_orders)) AS repeated_rows
UNION ALL
SELECT 'orderdetails' AS table_name,
       (SELECT count(*) FROM orderdetails) AS row_count,
       (SELECT count(*) FROM orderdetails WHERE orderNumber IS NULL OR productCode IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT)
        FROM (SELECT count(*) AS n FROM orderdetails WHERE orderNumber IS NOT NULL AND productCode IS NOT NULL
              GROUP BY orderNumber, productCode HAVING count(*) >= 2)) AS duplicate_key_rows,
       (SELECT count(*) FROM orderdetails) - (SELECT count(*) FROM (SELECT DISTINCT * FROM orderdetails)) AS repeated_rows
UNION ALL
SELECT 'payments' AS table_name,
       (SELECT count(*) FROM payments) AS row_count,
       (SELECT count(*) FROM payments WHERE customerNumber IS NULL OR checkNumber IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT)
        FROM (SELECT count(*) AS n FROM payments WHERE customerNumber IS NOT NULL AND checkNumber IS NOT NULL
              GROUP BY customerNumber, checkNumber HAVING count(*) >= 2)) AS duplicate_key_rows,
       (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS repeated_rows
