-- monthly_summary_view
SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS OrderMonth, CAST(sum(Sales) AS BIGINT) AS TotalSales,
       CAST(count(OrderID) AS BIGINT) AS TotalOrders
FROM shop_orders GROUP BY CAST(date_trunc('month', OrderDate) AS DATE)
