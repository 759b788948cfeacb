-- monthly_running_total
SELECT OrderMonth, TotalSales, CAST(sum(TotalSales) OVER (ORDER BY OrderMonth ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS RunningTotal
FROM (SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS OrderMonth, CAST(sum(Sales) AS BIGINT) AS TotalSales,
       CAST(count(OrderID) AS BIGINT) AS TotalOrders, CAST(sum(Quantity) AS BIGINT) AS TotalQuantities
FROM shop_orders GROUP BY CAST(date_trunc('month', OrderDate) AS DATE)) m
