-- order_ship_duration_by_month
SELECT OrderID, OrderDate, ShipDate,
       CAST(sum(date_diff('day', OrderDate, ShipDate)) OVER w // count(date_diff('day', OrderDate, ShipDate)) OVER w AS BIGINT) AS ShippingDuration
FROM shop_orders WINDOW w AS (PARTITION BY month(ShipDate))
