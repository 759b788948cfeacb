-- monthly_orders_snapshot
SELECT strftime(OrderDate, '%B') AS OrderMonth, CAST(count(OrderID) AS BIGINT) AS TotalOrders FROM shop_orders GROUP BY strftime(OrderDate, '%B')
