-- approx_frequent_products
SELECT ProductID, CAST(count(*) AS BIGINT) AS Orders FROM shop_orders
WHERE ProductID IS NOT NULL GROUP BY ProductID
HAVING count(*) >= 0.01 * (SELECT count(*) FROM shop_orders)
