-- Payments per calendar year.
SELECT year(paymentDate) AS year, count(*) AS payments
FROM payments
GROUP BY year(paymentDate)
