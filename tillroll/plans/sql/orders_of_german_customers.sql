-- orders_of_german_customers
SELECT * FROM shop_orders WHERE CustomerID IN (SELECT CustomerID FROM shop_customers WHERE Country = 'Germany')
