-- orders_grand_total
SELECT OrderID, OrderDate, ProductID, CAST(sum(Sales) OVER () AS BIGINT) AS TotalSales FROM shop_orders
