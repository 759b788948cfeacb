-- month_over_month_sales
SELECT OrderMonth, CurrentMonthSales, PrevMonthSales,
       CurrentMonthSales - PrevMonthSales AS MoM_Change,
       round(100.0 * CAST(CurrentMonthSales - PrevMonthSales AS DOUBLE) / CAST(nullif(PrevMonthSales, 0) AS DOUBLE), 1) AS MoM_Perc
FROM (SELECT month(ShipDate) AS OrderMonth, CAST(sum(Sales) AS BIGINT) AS CurrentMonthSales,
             CAST(lag(sum(Sales)) OVER (ORDER BY month(ShipDate) ASC NULLS FIRST) AS BIGINT) AS PrevMonthSales
      FROM shop_orders GROUP BY month(ShipDate)) t
