-- Payments, each with the rep who serves its customer now and the city they work in.
WITH desks AS (
  SELECT employeeNumber, offices.city AS desk
  FROM employees INNER JOIN offices USING (officeCode)
), served AS (
  SELECT customerNumber, employeeNumber, desk
  FROM desks INNER JOIN customers ON salesRepEmployeeNumber = employeeNumber
)
SELECT customerNumber, checkNumber, amount, employeeNumber, desk AS city
FROM served INNER JOIN payments USING (customerNumber)
