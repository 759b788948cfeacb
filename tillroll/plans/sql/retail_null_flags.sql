-- retail_null_flags
SELECT 'Transaction_ID' AS "Column", coalesce(bool_or((Transaction_ID IS NULL OR Transaction_ID IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Customer_ID' AS "Column", coalesce(bool_or((Customer_ID IS NULL OR Customer_ID IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Name' AS "Column", coalesce(bool_or((Name IS NULL OR Name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Email' AS "Column", coalesce(bool_or((Email IS NULL OR Email IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Phone' AS "Column", coalesce(bool_or((Phone IS NULL OR Phone IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Address' AS "Column", coalesce(bool_or((Address IS NULL OR Address IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'City' AS "Column", coalesce(bool_or((City IS NULL OR City IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'State' AS "Column", coalesce(bool_or((State IS NULL OR State IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Zipcode' AS "Column", coalesce(bool_or((Zipcode IS NULL OR Zipcode IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Country' AS "Column", coalesce(bool_or((Country IS NULL OR Country IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Age' AS "Column", coalesce(bool_or((Age IS NULL OR Age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Gender' AS "Column", coalesce(bool_or((Gender IS NULL OR Gender IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Income' AS "Column", coalesce(bool_or((Income IS NULL OR Income IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Customer_Segment' AS "Column", coalesce(bool_or((Customer_Segment IS NULL OR Customer_Segment IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Date' AS "Column", coalesce(bool_or((Date IS NULL OR Date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Year' AS "Column", coalesce(bool_or((Year IS NULL OR Year IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Month' AS "Column", coalesce(bool_or((Month IS NULL OR Month IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Time' AS "Column", coalesce(bool_or((Time IS NULL OR Time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Total_Purchases' AS "Column", coalesce(bool_or((Total_Purchases IS NULL OR Total_Purchases IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Amount' AS "Column", coalesce(bool_or((Amount IS NULL OR Amount IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Total_Amount' AS "Column", coalesce(bool_or((Total_Amount IS NULL OR Total_Amount IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Product_Category' AS "Column", coalesce(bool_or((Product_Category IS NULL OR Product_Category IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Payment_Method' AS "Column", coalesce(bool_or((Payment_Method IS NULL OR Payment_Method IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Order_Status' AS "Column", coalesce(bool_or((Order_Status IS NULL OR Order_Status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw UNION ALL
SELECT 'Ratings' AS "Column", coalesce(bool_or((Ratings IS NULL OR Ratings IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA'))), false) AS HasMissing FROM retail_raw
