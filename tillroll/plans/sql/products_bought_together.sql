WITH b AS (SELECT DISTINCT CustomerID, ProductID FROM shop_orders WHERE CustomerID IS NOT NULL AND ProductID IS NOT NULL),
n AS (SELECT count(DISTINCT CustomerID)::DOUBLE AS n FROM b),
p AS (SELECT ProductID, count(*)::DOUBLE AS c FROM b GROUP BY ALL),
t AS (SELECT x.ProductID, y.ProductID AS OtherProductID, count(*) AS Customers FROM b x JOIN b y USING (CustomerID) WHERE x.ProductID <> y.ProductID GROUP BY ALL)
SELECT t.ProductID, OtherProductID, Customers, Customers / n AS Support, Customers / p.c AS Confidence, Customers / p.c / (q.c / n) AS Lift
FROM t, n, p, p q WHERE p.ProductID = t.ProductID AND q.ProductID = OtherProductID AND Customers * 1000 >= n
