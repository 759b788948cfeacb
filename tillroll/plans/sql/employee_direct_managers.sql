-- employee_direct_managers
SELECT e.EmployeeID, e.FirstName, e.ManagerID, m.FirstName AS ManagerFirstName, m.LastName AS ManagerLastName
FROM shop_employees e JOIN shop_employees m ON e.ManagerID = m.EmployeeID
