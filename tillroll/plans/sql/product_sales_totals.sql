-- product_sales_totals
SELECT ProductID, CAST(sum(Sales) AS BIGINT) AS TotalSales FROM shop_orders GROUP BY ProductID
