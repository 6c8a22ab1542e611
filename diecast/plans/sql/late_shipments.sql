-- Orders shipped after their required date, with the days late.
SELECT orderNumber,
       customerNumber,
       status,
       requiredDate,
       shippedDate,
       CAST(shippedDate - requiredDate AS BIGINT) AS days_late
FROM customer_orders
WHERE shippedDate > requiredDate
