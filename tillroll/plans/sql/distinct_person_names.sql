-- distinct_person_names
SELECT FirstName, LastName FROM shop_customers UNION SELECT FirstName, LastName FROM shop_employees
