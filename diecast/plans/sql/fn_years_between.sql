-- Each order's age in completed years on 2025-02-28.
SELECT orderNumber,
       CAST((20250228 - (year(orderDate) * 10000 + month(orderDate) * 100 + day(orderDate)))
            // 10000 AS BIGINT) AS age
FROM customer_orders
