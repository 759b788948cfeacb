-- retail_category_values
WITH complete AS (
  SELECT * FROM retail_raw
  WHERE NOT (Transaction_ID IS NULL OR Transaction_ID IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Customer_ID IS NULL OR Customer_ID IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Name IS NULL OR Name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Email IS NULL OR Email IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Phone IS NULL OR Phone IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Address IS NULL OR Address IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (City IS NULL OR City IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (State IS NULL OR State IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Zipcode IS NULL OR Zipcode IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Country IS NULL OR Country IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Age IS NULL OR Age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Gender IS NULL OR Gender IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Income IS NULL OR Income IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Customer_Segment IS NULL OR Customer_Segment IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Date IS NULL OR Date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Year IS NULL OR Year IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Month IS NULL OR Month IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Time IS NULL OR Time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Total_Purchases IS NULL OR Total_Purchases IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Amount IS NULL OR Amount IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Total_Amount IS NULL OR Total_Amount IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Product_Category IS NULL OR Product_Category IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Payment_Method IS NULL OR Payment_Method IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Order_Status IS NULL OR Order_Status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA')) AND NOT (Ratings IS NULL OR Ratings IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))),
dedup AS (SELECT DISTINCT CAST(Transaction_ID AS DECIMAL(38,18)) AS Transaction_ID, CAST(Customer_ID AS DECIMAL(38,18)) AS Customer_ID, Name, City, State, CAST(Zipcode AS DECIMAL(38,18)) AS Zipcode, Country, CAST(Age AS DECIMAL(38,18)) AS Age, Gender, Income, Customer_Segment, Date, CAST(Total_Purchases AS DECIMAL(38,18)) AS Total_Purchases, CAST(Amount AS DECIMAL(38,18)) AS Amount, CAST(Total_Amount AS DECIMAL(38,18)) AS Total_Amount, Product_Category, Payment_Method, Ratings FROM complete),
clean AS (SELECT CAST(trunc(Transaction_ID) AS BIGINT) AS Transaction_ID, CAST(trunc(Customer_ID) AS BIGINT) AS Customer_ID, Name, City, State, CAST(trunc(Zipcode) AS BIGINT) AS Zipcode, Country, CAST(trunc(Age) AS BIGINT) AS Age, Gender, Income, Customer_Segment, strptime(Date, '%m/%d/%Y') AS Date, CAST(trunc(Total_Purchases) AS BIGINT) AS Total_Purchases, CAST(Amount AS DOUBLE) AS Unit_Price, CAST(Total_Amount AS DOUBLE) AS Sales, Product_Category, Payment_Method, Ratings FROM dedup)
SELECT 'Income' AS "Column", Income AS Value FROM clean UNION
SELECT 'Country' AS "Column", Country AS Value FROM clean UNION
SELECT 'Customer_Segment' AS "Column", Customer_Segment AS Value FROM clean UNION
SELECT 'Gender' AS "Column", Gender AS Value FROM clean
