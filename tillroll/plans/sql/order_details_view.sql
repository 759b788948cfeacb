-- order_details_view
SELECT shop_orders.OrderID, shop_orders.OrderDate, shop_products.Product, shop_products.Category,
       coalesce(shop_customers.FirstName, '') || ' ' || coalesce(shop_customers.LastName, '') AS CustomerName,
       shop_customers.Country AS CustomerCountry,
       coalesce(shop_employees.FirstName, '') || ' ' || coalesce(shop_employees.LastName, '') AS SalesName,
       shop_employees.Department, shop_orders.Sales, shop_orders.Quantity
FROM shop_orders
LEFT JOIN shop_products ON shop_products.ProductID = shop_orders.ProductID
LEFT JOIN shop_customers ON shop_customers.CustomerID = shop_orders.CustomerID
LEFT JOIN shop_employees ON shop_employees.EmployeeID = shop_orders.SalesPersonID
