-- Dated payments and all payments.
SELECT count(paymentDate) AS dated_payments, count(*) AS payments FROM payments
