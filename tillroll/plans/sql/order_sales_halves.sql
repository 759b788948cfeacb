-- order_sales_halves
SELECT OrderID, Sales, CAST(ntile(2) OVER (ORDER BY Sales DESC NULLS LAST, OrderID ASC) AS INTEGER) AS Buckets FROM shop_orders
