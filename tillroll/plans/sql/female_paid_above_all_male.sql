-- female_paid_above_all_male
SELECT EmployeeID, FirstName, LastName, Department, BirthDate, Gender, Salary, ManagerID FROM shop_employees WHERE Gender = 'F' AND Salary > ALL (SELECT Salary FROM shop_employees WHERE Gender = 'M')
