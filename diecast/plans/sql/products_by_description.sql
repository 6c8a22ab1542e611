-- Products mentioning 'tires' whose product line's description mentions 'Vintage'.
SELECT p.*
FROM products p
WHERE contains(lower(strip_accents(p.productDescription)), 'tires')
  AND EXISTS (SELECT 1
              FROM productlines pl
              WHERE pl.productLine = p.productLine
                AND contains(lower(strip_accents(pl.textDescription)), 'vintage'))
