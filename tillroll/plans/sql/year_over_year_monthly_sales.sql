-- year_over_year_monthly_sales
WITH m AS (SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS OrderMonth, CAST(sum(Sales) AS BIGINT) AS TotalSales,
       CAST(count(OrderID) AS BIGINT) AS TotalOrders, CAST(sum(Quantity) AS BIGINT) AS TotalQuantities
FROM shop_orders GROUP BY CAST(date_trunc('month', OrderDate) AS DATE))
SELECT a.OrderMonth, a.TotalSales, b.TotalSales AS PrevYearSales,
       round(100.0 * CAST(a.TotalSales - b.TotalSales AS DOUBLE) / CAST(nullif(b.TotalSales, 0) AS DOUBLE), 1) AS YoY_Perc
FROM m a LEFT JOIN m b ON b.OrderMonth = CAST(a.OrderMonth - INTERVAL 12 MONTH AS DATE)
