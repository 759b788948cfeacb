WITH o AS (SELECT DISTINCT ON (OrderID) * FROM shop_orders_archive ORDER BY OrderID, CreationTime DESC),
j AS (SELECT o, n, CASE WHEN o.OrderID IS NULL THEN 'insert' WHEN n.OrderID IS NULL THEN 'delete' ELSE 'update' END AS Change,
      CASE WHEN n.OrderID IS NULL THEN o ELSE n END AS r
      FROM o FULL JOIN shop_orders n ON o.OrderID = n.OrderID WHERE o IS DISTINCT FROM n)
SELECT r.OrderID, Change, CASE WHEN Change = 'update' THEN concat_ws(',',
    CASE WHEN o.ProductID IS DISTINCT FROM n.ProductID THEN 'ProductID' END, CASE WHEN o.CustomerID IS DISTINCT FROM n.CustomerID THEN 'CustomerID' END,
    CASE WHEN o.SalesPersonID IS DISTINCT FROM n.SalesPersonID THEN 'SalesPersonID' END, CASE WHEN o.OrderDate IS DISTINCT FROM n.OrderDate THEN 'OrderDate' END,
    CASE WHEN o.ShipDate IS DISTINCT FROM n.ShipDate THEN 'ShipDate' END, CASE WHEN o.OrderStatus IS DISTINCT FROM n.OrderStatus THEN 'OrderStatus' END,
    CASE WHEN o.Quantity IS DISTINCT FROM n.Quantity THEN 'Quantity' END, CASE WHEN o.Sales IS DISTINCT FROM n.Sales THEN 'Sales' END,
    CASE WHEN o.CreationTime IS DISTINCT FROM n.CreationTime THEN 'CreationTime' END) ELSE '' END AS ChangedColumns,
    r.ProductID, r.CustomerID, r.SalesPersonID, r.OrderDate, r.ShipDate, r.OrderStatus, r.Quantity, r.Sales, r.CreationTime FROM j
