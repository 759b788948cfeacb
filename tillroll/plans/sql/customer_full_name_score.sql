-- customer_full_name_score
SELECT CustomerID, coalesce(FirstName, '') || ' ' || coalesce(LastName, '') AS FullName,
       CAST(coalesce(Score, 0) + 10 AS INTEGER) AS ScoreWithBonus FROM shop_customers
