-- lowest_two_customers
SELECT CustomerID, TotalSales, CAST(row_number() OVER (ORDER BY TotalSales ASC NULLS FIRST, CustomerID ASC NULLS FIRST) AS INTEGER) AS RankByCustomer
FROM (SELECT CustomerID, CAST(sum(Sales) AS BIGINT) AS TotalSales FROM shop_orders GROUP BY CustomerID) g
ORDER BY TotalSales ASC NULLS FIRST, CustomerID ASC NULLS FIRST LIMIT 2
