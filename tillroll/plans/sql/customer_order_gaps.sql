-- customer_order_gaps
SELECT OrderID, CustomerID, OrderDate, NextOrder, CAST(date_diff('day', OrderDate, NextOrder) AS INTEGER) AS DaysUntilNextOrder
FROM (SELECT OrderID, CustomerID, OrderDate,
             lead(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate ASC, OrderID ASC) AS NextOrder
      FROM shop_orders) t
