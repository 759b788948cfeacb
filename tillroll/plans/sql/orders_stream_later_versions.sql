SELECT o.OrderID, o.CreationTime AS OrderTime, o.OrderStatus, o.Sales, v.CreationTime AS VersionTime, v.OrderStatus AS VersionStatus, v.Sales AS VersionSales
FROM shop_orders_feed o JOIN (SELECT DISTINCT ON (OrderID, CreationTime) * FROM shop_orders_archive) v ON v.OrderID = o.OrderID
    AND v.CreationTime > o.CreationTime AND v.CreationTime <= o.CreationTime + INTERVAL 720 HOUR
