-- top_sale_per_product
SELECT OrderID, ProductID, Sales, CAST(RankByProduct AS INTEGER) AS RankByProduct FROM (
  SELECT OrderID, ProductID, Sales,
         row_number() OVER (PARTITION BY ProductID ORDER BY Sales DESC NULLS LAST, OrderID ASC) AS RankByProduct
  FROM shop_orders) t
WHERE RankByProduct = 1
