-- orders_current_state
SELECT OrderID, ProductID, CustomerID, SalesPersonID, OrderDate, ShipDate, OrderStatus, Quantity, Sales, CreationTime FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY CreationTime DESC, live DESC) AS rn FROM (
    SELECT *, 1 AS live FROM shop_orders UNION ALL SELECT *, 0 AS live FROM shop_orders_archive) u) t
WHERE rn = 1
