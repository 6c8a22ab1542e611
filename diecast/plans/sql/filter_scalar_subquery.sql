-- Products at the highest purchase price.
SELECT * FROM products WHERE buyPrice = (SELECT max(buyPrice) FROM products)
