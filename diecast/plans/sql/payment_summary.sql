-- Number of payments with a check number, least and greatest amount.
SELECT count(checkNumber) AS num_of_payments,
       min(amount) AS minimum_amount,
       max(amount) AS maximum_amount
FROM payments
