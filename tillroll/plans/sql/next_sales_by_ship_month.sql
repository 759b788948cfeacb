-- next_sales_by_ship_month
SELECT OrderID, ShipDate, Sales, lead(Sales, 1, 0) OVER (ORDER BY month(ShipDate) ASC NULLS FIRST, OrderID ASC) AS NextSales FROM shop_orders
