-- Every row and column of products.
SELECT * FROM products
