-- product_sales_extremes
SELECT OrderID, ProductID, Sales,
       max(Sales) OVER w AS HighestSales,
       CASE WHEN count(*) OVER w = count(Sales) OVER w THEN min(Sales) OVER w END AS LowestSales,
       Sales - CASE WHEN count(*) OVER w = count(Sales) OVER w THEN min(Sales) OVER w END AS Diff
FROM shop_orders
WINDOW w AS (PARTITION BY ProductID)
