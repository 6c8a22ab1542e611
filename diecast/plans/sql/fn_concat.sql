-- Every employee's full name; NULL when a part is NULL.
SELECT employeeNumber, firstName || ' ' || lastName AS name FROM employees
