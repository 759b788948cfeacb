WITH d AS (SELECT Category, OrderDate, coalesce(sum(Sales), 0) AS s FROM shop_orders LEFT JOIN shop_products USING (ProductID) GROUP BY ALL),
c AS (SELECT Category, unnest(generate_series(min(OrderDate), max(OrderDate), INTERVAL 1 DAY))::DATE AS OrderDate FROM d GROUP BY Category),
f AS (SELECT c.Category, c.OrderDate, coalesce(s, 0)::BIGINT AS s FROM c LEFT JOIN d ON c.OrderDate = d.OrderDate AND c.Category IS NOT DISTINCT FROM d.Category),
w AS (SELECT *, list(s) OVER (PARTITION BY Category ORDER BY OrderDate ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS b FROM f),
t AS (SELECT *, list_median(b)::DOUBLE AS m FROM w WHERE len(b) = 28),
r AS (SELECT *, list_median([abs(x - m) FOR x IN b])::DOUBLE AS spread FROM t)
SELECT Category, OrderDate AS SalesDate, s AS DailySales, m AS TypicalSales, spread AS Spread FROM r WHERE abs(s - m) > 5 * spread
