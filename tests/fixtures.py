"""Small hand-made tables with hand-worked answers.

The rows cover ties, NULL measures and keys, unknown keys, values exactly on a
threshold, the same month in two years and a customer without orders.  All
names, e-mail addresses and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from tillroll.sources import tables

D = dt.date
T = dt.datetime

ORDERS = [
    (1, 11, 1, 2, D(2023, 1, 5), D(2023, 1, 8), "Open", 1, 40, T(2023, 1, 5, 9)),
    (2, 11, 2, 3, D(2023, 1, 20), D(2023, 1, 24), "Closed", 2, 40, T(2023, 1, 20, 9)),
    (3, 12, 1, 2, D(2023, 1, 30), D(2023, 2, 2), "Closed", 1, 30, T(2023, 1, 30, 9)),
    (4, 12, 2, 4, D(2023, 2, 10), D(2023, 2, 16), "Closed", 3, 60, T(2023, 2, 10, 9)),
    (5, 13, 3, None, D(2023, 2, 11), None, "Open", 1, 80, T(2023, 2, 11, 9)),
    (6, 11, 1, 3, D(2023, 3, 1), D(2023, 3, 3), "Closed", 2, 35, T(2023, 3, 1, 9)),
    (7, 99, 9, 2, D(2024, 1, 10), D(2024, 1, 14), "Open", 1, 10, T(2024, 1, 10, 9)),
    (8, 12, 4, 5, D(2024, 1, 12), D(2024, 1, 16), "Open", None, None, T(2024, 1, 12, 9)),
]

ARCHIVE = [
    (1, 11, 1, 2, D(2023, 1, 5), D(2023, 1, 8), "Open", 1, 40, T(2023, 1, 5, 9)),
    (1, 11, 1, 2, D(2023, 1, 5), D(2023, 1, 8), "Closed", 1, 40, T(2023, 1, 9, 9)),
    (2, 11, 2, 3, D(2023, 1, 20), D(2023, 1, 24), "Closed", 2, 40, T(2023, 1, 20, 9)),
]

CUSTOMERS = [
    (1, "Ana", "Roth", "Germany", 300),
    (2, "Ben", None, "USA", None),
    (3, "Cy", "Lund", "Brazil", 50),
    (4, "Di", "Moss", None, 0),
    (5, "Eli", "Park", "Germany", 900),
]

EMPLOYEES = [
    (1, "Ana", "Roth", "Exec", D(1970, 12, 31), "F", 90, None),
    (2, "Ben", None, "Sales", D(1985, 1, 1), "M", 70, 1),
    (3, "Gil", "Shaw", "Sales", D(1990, 6, 15), "F", 60, 1),
    (4, "Hal", "Tran", "Sales", D(1992, 2, 29), "M", 50, 2),
    (5, "Ivy", "Ueda", "Support", D(2000, 7, 1), "F", 50, 4),
    (6, "Jo", "Vale", "Support", D(1999, 3, 3), "F", None, 77),
]

PRODUCTS = [
    (11, "Lamp", "Home", 10),
    (12, "Desk", "Home", 25),
    (13, "Pen", "Office", 25),
    (14, "Ink", "Office", 19),
    (15, "Safe", "Office", 30),
]

# Raw retail rows: the first two differ only in dropped columns; row 5 lacks
# an e-mail and row 6 has 'N/A' as phone, so both are incomplete.
_RETAIL = [
    ("1.0", "7.0", "a@example.com", "1", '1 "Elm" St, B', "01234", "USA", "30.0", "Male", "Low", "Regular",
     "1/5/2023", "2023", "January", "9:00", "2.0", "5.0", "10.0", "Sent"),
    ("1.0", "7.0", "b@example.com", "1", "1 Elm St", "01234", "USA", "30.0", "Male", "Low", "Regular",
     "1/5/2023", "2023", "January", "9:05", "2.0", "5.0", "10.0", "Open"),
    ("2.0", "7.0", "a@example.com", "1", "1 Elm St", "01234", "USA", "30.9", "Male", "Low", "Regular",
     "1/20/2023", "2023", "January", "9:00", "1.0", "15.0", "15.0", "Sent"),
    ("3.0", "8.0", "c@example.com", "2", "2 Oak St", "50667", "Germany", "41.0", "Female", "High", "Premium",
     "2/3/2023", "2023", "February", "9:00", "4.0", "5.0", "20.0", "Sent"),
    ("4.0", "9.0", "d@example.com", "3", "3 Ash St", "70000", "UK", "52.0", "Female", "Low", "Regular",
     "1/9/2024", "2024", "January", "9:00", "1.0", "41.0", "41.0", "Sent"),
    ("5.0", "9.0", "", "3", "3 Ash St", "70000", "UK", "52.0", "Female", "Low", "Regular",
     "3/1/2023", "2023", "March", "9:00", "1.0", "8.0", "8.0", "Sent"),
    ("6.0", "9.0", "d@example.com", "N/A", "3 Ash St", "70000", "UK", "52.0", "Female", "Low", "Regular",
     "3/2/2023", "2023", "March", "9:00", "1.0", "9.0", "9.0", "Sent"),
]
_RETAIL_COLS = ["Transaction_ID", "Customer_ID", "Email", "Phone", "Address", "Zipcode", "Country", "Age", "Gender",
                "Income", "Customer_Segment", "Date", "Year", "Month", "Time", "Total_Purchases", "Amount",
                "Total_Amount", "Order_Status"]
_RETAIL_FILL = {"Name": "Pat", "City": "Springfield", "State": "IL", "Product_Category": "Books",
                "Payment_Method": "Cash", "Ratings": "4"}


def retail_rows() -> list[tuple]:
    out = []
    for row in _RETAIL:
        values = dict(zip(_RETAIL_COLS, row))
        values.update(_RETAIL_FILL)
        out.append(tuple(values[c] for c in tables.RETAIL_RAW_COLUMNS))
    return out


def write_tables(spark: SparkSession, folder: str, overrides: dict[str, list[tuple]] | None = None) -> str:
    """Write the fixture tables as ``<folder>/<name>.parquet``."""
    data = {
        "shop_orders": ORDERS, "shop_orders_archive": ARCHIVE, "shop_customers": CUSTOMERS,
        "shop_employees": EMPLOYEES, "shop_products": PRODUCTS, "retail_raw": retail_rows(),
    }
    data.update(overrides or {})
    for name, rows in data.items():
        df = spark.createDataFrame(rows, tables.SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
