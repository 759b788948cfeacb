-- total_sales
SELECT CAST(sum(Sales) AS BIGINT) AS TotalSales FROM shop_orders
