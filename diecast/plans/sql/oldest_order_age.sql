-- Orders of the earliest order date and the whole years since then, as of today.
SELECT orderNumber,
       customerNumber,
       CAST(((year(current_date) * 10000 + month(current_date) * 100 + day(current_date))
             - (year(orderDate) * 10000 + month(orderDate) * 100 + day(orderDate))) // 10000
            AS BIGINT) AS antiquity
FROM customer_orders
WHERE orderDate = (SELECT min(orderDate) FROM customer_orders)
