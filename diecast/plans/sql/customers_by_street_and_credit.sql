-- Customers on a lane (plain substrings, case- and accent-blind) above a credit floor.
SELECT *
FROM customers
WHERE (contains(lower(strip_accents(addressLine1)), 'lane')
       OR contains(lower(strip_accents(addressLine1)), 'ln.'))
  AND creditLimit > 80000
