-- customer_big_order_counts
SELECT CustomerID, CAST(count(*) FILTER (WHERE Sales > 30) AS BIGINT) AS OrderCount FROM shop_orders GROUP BY CustomerID
