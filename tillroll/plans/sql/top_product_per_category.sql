-- top_product_per_category
WITH t AS (SELECT ProductID, CAST(sum(Sales) AS BIGINT) AS TotalSales FROM shop_orders GROUP BY ProductID),
j AS (SELECT p.Category, t.ProductID, p.Product, t.TotalSales FROM t LEFT JOIN shop_products p ON p.ProductID = t.ProductID)
SELECT Category, ProductID, Product, TotalSales FROM (
  SELECT *, row_number() OVER (PARTITION BY Category ORDER BY TotalSales DESC NULLS LAST, ProductID ASC NULLS FIRST) AS rn FROM j) x
WHERE rn = 1
