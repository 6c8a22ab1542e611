-- Least and greatest payment amount and date.
SELECT min(amount) AS minimum_amount,
       max(amount) AS maximum_amount,
       min(paymentDate) AS first_payment,
       max(paymentDate) AS last_payment
FROM payments
