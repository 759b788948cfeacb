-- top_price_fraction_products
SELECT Product, Price, DistRank FROM (
  SELECT Product, Price, cume_dist() OVER (ORDER BY Price DESC NULLS LAST) AS DistRank FROM shop_products) t
WHERE DistRank <= 0.4
