WITH v AS (SELECT DISTINCT ON (OrderID, CreationTime) * FROM (
    SELECT OrderID, CreationTime, OrderStatus, Sales, 1 AS live FROM shop_orders UNION ALL SELECT OrderID, CreationTime, OrderStatus, Sales, 0 FROM shop_orders_archive)
    ORDER BY OrderID, CreationTime, live DESC),
m AS (SELECT unnest(generate_series(date_trunc('month', min(CreationTime)), max(CreationTime), INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS midnight FROM v),
s AS (SELECT midnight, OrderStatus, Sales FROM m JOIN v ON CreationTime < midnight QUALIFY row_number() OVER (PARTITION BY midnight, OrderID ORDER BY CreationTime DESC) = 1)
SELECT (midnight - INTERVAL 1 DAY)::DATE AS ReportDate, OrderStatus, count(*) AS Orders, sum(Sales)::BIGINT AS Sales FROM s GROUP BY ALL
