-- order_id_halves
SELECT CAST(ntile(2) OVER (ORDER BY OrderID DESC) AS INTEGER) AS Buckets, * FROM shop_orders
