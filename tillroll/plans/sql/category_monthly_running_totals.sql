-- category_monthly_running_totals
WITH m AS (
  SELECT p.Category, CAST(date_trunc('month', o.OrderDate) AS DATE) AS OrderMonth, CAST(sum(o.Sales) AS BIGINT) AS TotalSales
  FROM shop_orders o LEFT JOIN shop_products p ON p.ProductID = o.ProductID
  GROUP BY p.Category, CAST(date_trunc('month', o.OrderDate) AS DATE))
SELECT Category, OrderMonth, TotalSales,
       CAST(sum(TotalSales) OVER (PARTITION BY Category ORDER BY OrderMonth ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS RunningTotal
FROM m
