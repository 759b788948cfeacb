-- orders_product_status_total
SELECT OrderID, OrderDate, ProductID, OrderStatus, CAST(sum(Sales) OVER (PARTITION BY ProductID, OrderStatus) AS BIGINT) AS TotalSalesByProductAndStatus FROM shop_orders
