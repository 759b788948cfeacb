-- customer_sales_rank
SELECT CustomerID, CAST(sum(Sales) AS BIGINT) AS CustomerSales,
       CAST(rank() OVER (ORDER BY sum(Sales) DESC NULLS LAST) AS INTEGER) AS CustomerRank
FROM shop_orders GROUP BY CustomerID
