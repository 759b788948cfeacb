-- employee_hierarchy_levels
WITH RECURSIVE h(EmployeeID, FirstName, ManagerID, Level) AS (
  SELECT EmployeeID, FirstName, ManagerID, 1 FROM shop_employees WHERE ManagerID IS NULL
  UNION ALL
  SELECT e.EmployeeID, e.FirstName, e.ManagerID, h.Level + 1 FROM shop_employees e JOIN h ON e.ManagerID = h.EmployeeID)
SELECT EmployeeID, FirstName, ManagerID, CAST(Level AS INTEGER) AS Level FROM h
