-- order_sales_segments
SELECT OrderID, Sales, CAST(Buckets AS INTEGER) AS Buckets,
       CASE Buckets WHEN 1 THEN 'High' WHEN 2 THEN 'Medium' WHEN 3 THEN 'Low' END AS SalesSegmentation
FROM (SELECT OrderID, Sales, ntile(3) OVER (ORDER BY Sales DESC NULLS LAST, OrderID ASC) AS Buckets FROM shop_orders) t
