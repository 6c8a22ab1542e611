-- Offices in San Francisco, ignoring case and accents.
SELECT * FROM offices WHERE lower(strip_accents(city)) = 'san francisco'
