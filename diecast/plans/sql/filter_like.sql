-- Customers whose first address line holds 'Lane', ignoring case and accents.
SELECT * FROM customers WHERE contains(lower(strip_accents(addressLine1)), 'lane')
