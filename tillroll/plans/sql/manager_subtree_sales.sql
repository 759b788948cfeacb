-- manager_subtree_sales
WITH RECURSIVE h(EmployeeID, Level, Path) AS (
  SELECT EmployeeID, 1, [EmployeeID] FROM shop_employees WHERE ManagerID IS NULL
  UNION ALL
  SELECT e.EmployeeID, h.Level + 1, list_append(h.Path, e.EmployeeID) FROM shop_employees e JOIN h ON e.ManagerID = h.EmployeeID),
own AS (SELECT SalesPersonID AS EmployeeID, sum(Sales) AS s FROM shop_orders GROUP BY SalesPersonID),
v AS (SELECT h.EmployeeID, h.Level, h.Path, CAST(coalesce(own.s, 0) AS BIGINT) AS OwnSales FROM h LEFT JOIN own ON own.EmployeeID = h.EmployeeID),
credit AS (SELECT unnest(Path) AS Ancestor, OwnSales FROM v)
SELECT v.EmployeeID, CAST(v.Level AS INTEGER) AS Level, v.OwnSales,
       CAST((SELECT sum(c.OwnSales) FROM credit c WHERE c.Ancestor = v.EmployeeID) AS BIGINT) AS TeamSales
FROM v
