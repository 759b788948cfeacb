-- order_sales_dense_rank
SELECT OrderID, ProductID, Sales, CAST(dense_rank() OVER (ORDER BY Sales DESC NULLS LAST) AS INTEGER) AS SalesRank FROM shop_orders
