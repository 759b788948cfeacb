-- days_since_previous_order
SELECT OrderID, OrderDate, PrevOrder, CAST(date_diff('day', PrevOrder, OrderDate) AS INTEGER) AS DaysBetweenOrders
FROM (SELECT OrderID, OrderDate, lag(OrderDate) OVER (ORDER BY OrderDate ASC, OrderID ASC) AS PrevOrder FROM shop_orders) t
