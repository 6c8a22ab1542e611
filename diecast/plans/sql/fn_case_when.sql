-- Every payment's band.
SELECT checkNumber,
       amount,
       CASE WHEN amount > 50000 THEN 'Very high payment'
            WHEN amount >= 15000 THEN 'Medium payment'
            ELSE 'Low payment' END AS category
FROM payments
