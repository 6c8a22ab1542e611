-- All product columns of the products whose product line exists.
SELECT p.*
FROM products p
WHERE p.productLine IN (SELECT productLine FROM productlines)
