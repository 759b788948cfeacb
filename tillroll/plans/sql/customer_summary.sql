-- customer_summary
WITH g AS (
  SELECT CustomerID, CAST(sum(Sales) AS BIGINT) AS TotalSales, max(OrderDate) AS LastOrderDate
  FROM shop_orders GROUP BY CustomerID),
r AS (
  SELECT *, CAST(rank() OVER (ORDER BY TotalSales DESC NULLS LAST) AS INTEGER) AS CustomerRank,
         CASE WHEN TotalSales > 100 THEN 'High' WHEN TotalSales > 80 THEN 'Medium' ELSE 'Low' END AS CustomerSegments
  FROM g)
SELECT c.CustomerID, c.FirstName, c.LastName, r.TotalSales, r.LastOrderDate, r.CustomerRank, r.CustomerSegments
FROM shop_customers c LEFT JOIN r ON r.CustomerID = c.CustomerID
