-- female_paid_above_any_male
SELECT EmployeeID, FirstName, LastName, Department, BirthDate, Gender, Salary, ManagerID FROM shop_employees WHERE Gender = 'F' AND Salary > ANY (SELECT Salary FROM shop_employees WHERE Gender = 'M' AND Salary IS NOT NULL)
