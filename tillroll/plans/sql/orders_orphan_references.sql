-- orders_orphan_references
SELECT OrderID, 'ProductID' AS RefColumn, ProductID AS RefValue FROM shop_orders
WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM shop_products WHERE ProductID IS NOT NULL)
UNION ALL
SELECT OrderID, 'CustomerID', CustomerID FROM shop_orders
WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM shop_customers WHERE CustomerID IS NOT NULL)
UNION ALL
SELECT OrderID, 'SalesPersonID', SalesPersonID FROM shop_orders
WHERE SalesPersonID IS NOT NULL AND SalesPersonID NOT IN (SELECT EmployeeID FROM shop_employees WHERE EmployeeID IS NOT NULL)
