-- orders_grand_and_product_totals
SELECT OrderID, OrderDate, ProductID, CAST(sum(Sales) OVER () AS BIGINT) AS TotalSales, CAST(sum(Sales) OVER (PARTITION BY ProductID) AS BIGINT) AS TotalSalesByProduct FROM shop_orders
