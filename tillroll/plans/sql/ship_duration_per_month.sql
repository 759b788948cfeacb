-- ship_duration_per_month
SELECT month(ShipDate) AS ShipMonth,
       CAST(sum(date_diff('day', OrderDate, ShipDate)) // count(date_diff('day', OrderDate, ShipDate)) AS BIGINT) AS ShippingDuration
FROM shop_orders GROUP BY month(ShipDate)
