-- order_sales_rank
SELECT OrderID, OrderDate, Sales, CAST(rank() OVER (ORDER BY Sales DESC NULLS LAST) AS INTEGER) AS RankSales FROM shop_orders
