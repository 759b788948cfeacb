-- customer_value_segments
WITH g AS (
  SELECT CustomerID, max(OrderDate) AS LastOrderDate, CAST(count(*) AS BIGINT) AS TotalOrders, CAST(sum(Sales) AS BIGINT) AS TotalSales
  FROM shop_orders GROUP BY CustomerID)
SELECT CustomerID, LastOrderDate, TotalOrders, TotalSales,
       CAST(ntile(3) OVER (ORDER BY LastOrderDate DESC, CustomerID ASC NULLS FIRST) AS INTEGER) AS RecencyTile,
       CAST(ntile(3) OVER (ORDER BY TotalOrders DESC, CustomerID ASC NULLS FIRST) AS INTEGER) AS FrequencyTile,
       CAST(ntile(3) OVER (ORDER BY TotalSales DESC NULLS LAST, CustomerID ASC NULLS FIRST) AS INTEGER) AS MonetaryTile
FROM g
