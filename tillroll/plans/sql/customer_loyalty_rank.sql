-- customer_loyalty_rank
WITH gaps AS (
  SELECT CustomerID, date_diff('day', OrderDate, lead(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate)) AS gap
  FROM shop_orders),
a AS (SELECT CustomerID, CAST(sum(gap) // count(gap) AS BIGINT) AS AvgDays FROM gaps GROUP BY CustomerID)
SELECT CustomerID, AvgDays, CAST(rank() OVER (ORDER BY AvgDays ASC NULLS LAST) AS INTEGER) AS CustomerRank FROM a
