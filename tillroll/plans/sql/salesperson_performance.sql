-- salesperson_performance
WITH per AS (SELECT SalesPersonID, count(*) AS n, sum(Sales) AS s FROM shop_orders GROUP BY SalesPersonID)
SELECT e.EmployeeID, coalesce(e.FirstName, '') || ' ' || coalesce(e.LastName, '') AS SalesName, e.Department,
       CAST(coalesce(per.n, 0) AS BIGINT) AS TotalOrders, CAST(per.s AS BIGINT) AS TotalSales,
       CAST(rank() OVER (PARTITION BY e.Department ORDER BY per.s DESC NULLS LAST) AS INTEGER) AS DeptRank
FROM shop_employees e LEFT JOIN per ON per.SalesPersonID = e.EmployeeID
