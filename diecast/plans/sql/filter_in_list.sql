-- Payments dated 2004-11-15 or 2004-11-17.
SELECT * FROM payments WHERE paymentDate IN (DATE '2004-11-15', DATE '2004-11-17')
