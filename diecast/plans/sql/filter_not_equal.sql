-- Employees with a title other than Sales Rep; NULL titles fail.
SELECT * FROM employees WHERE lower(strip_accents(jobTitle)) <> 'sales rep'
