-- Employees whose office code reads as the number 7.
SELECT * FROM employees WHERE TRY_CAST(officeCode AS DOUBLE) = 7
