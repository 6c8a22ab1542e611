-- Every product at the highest purchase price, ties kept.
SELECT buyPrice AS purchase_price,
       quantityInStock AS quantity_in_stock,
       productName AS product_name
FROM products
WHERE buyPrice = (SELECT max(buyPrice) FROM products)
