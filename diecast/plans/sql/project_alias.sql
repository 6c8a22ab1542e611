-- Price, stock and name of every product, renamed.
SELECT buyPrice AS purchase_price,
       quantityInStock AS quantity_in_stock,
       productName AS product_name
FROM products
