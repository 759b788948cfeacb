-- archive_latest_versions
SELECT OrderID, ProductID, CustomerID, SalesPersonID, OrderDate, ShipDate, OrderStatus, Quantity, Sales, CreationTime FROM (
  SELECT row_number() OVER (PARTITION BY OrderID ORDER BY CreationTime DESC) AS rn, * FROM shop_orders_archive) t
WHERE rn = 1
