-- employee_ages
SELECT EmployeeID, FirstName, LastName, Department, BirthDate, Gender, Salary, ManagerID, CAST(year(DATE '2025-01-01') - year(BirthDate) AS INTEGER) AS EmployeeAge FROM shop_employees
