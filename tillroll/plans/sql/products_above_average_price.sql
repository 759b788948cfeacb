-- products_above_average_price
SELECT ProductID, Price, AvgPrice FROM (
  SELECT ProductID, Price, (SELECT CAST(sum(Price) // count(Price) AS BIGINT) FROM shop_products) AS AvgPrice FROM shop_products) t
WHERE Price > AvgPrice
