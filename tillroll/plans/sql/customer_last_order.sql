-- customer_last_order
SELECT CustomerID, max(OrderDate) AS LastOrderDate FROM shop_orders GROUP BY CustomerID
