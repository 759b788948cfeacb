-- order_details_country_monthly
SELECT CustomerCountry, CAST(date_trunc('month', OrderDate) AS DATE) AS OrderMonth,
       CAST(sum(Sales) AS BIGINT) AS TotalSales, CAST(count(*) AS BIGINT) AS TotalOrders,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantities
FROM ({order_details_view})
GROUP BY ALL
