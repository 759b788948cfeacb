-- order_status_monthly_share
SELECT OrderMonth, OrderStatus, Orders, TotalSales,
       round(Orders * 100.0 / sum(Orders) OVER (PARTITION BY OrderMonth), 1) AS OrderShare
FROM (SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS OrderMonth, OrderStatus,
             CAST(count(*) AS BIGINT) AS Orders, CAST(sum(Sales) AS BIGINT) AS TotalSales
      FROM shop_orders GROUP BY CAST(date_trunc('month', OrderDate) AS DATE), OrderStatus) t
