"""A small, hand-made sales database with the awkward cases in it.

All names, numbers and dates below are made up for the tests. Only the
columns the reports read are filled; the rest of each declared schema is
NULL. It holds ties, exact thresholds, NULLs, letter case and accents,
two offices in one city, an office without staff, a customer without a
rep, repeated order lines and a repeated check number.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from diecast.sources.schemas import SCHEMAS
from diecast.sources.tables import SalesTables


def d(text: str | None):
    return None if text is None else dt.date.fromisoformat(text)


def m(text: str | None):
    return None if text is None else Decimal(text)


OFFICES = ("officeCode", "city", "state", "country"), [
    ("1", "San Francisco", "CA", "USA"),
    ("2", "NYC", "NY", "USA"),
    ("3", "Albany", "NY", "usa"),
    ("4", "Tokyo", None, "Japan"),
    ("5", "tokyo", None, "Japan"),
    ("6", "Lyon", None, "France"),
    ("7", "Oslo", None, "Norway"),
]

EMPLOYEES = ("employeeNumber", "firstName", "lastName", "officeCode", "reportsTo", "jobTitle"), [
    (1, "Ada", "Stone", "1", None, "President"),
    (2, "Ben", "de Vries", "1", 1, "Sales Rep"),
    (3, "Cy", "Moss", "2", 1, "sales rep"),
    (4, "Di", "Park", "3", 1, "Sales Rep"),
    (5, "Eri", "Sato", "4", 1, "Sales Rep"),
    (6, "Fu", "Abe", "4", 1, "Sales Manager"),
    (7, "Gen", "Ito", "5", 6, "Sales Rep"),
    (8, "Hal", "Roy", "6", 1, "Sales Rep"),
    (9, "Ivy", "Blanc", "6", 1, "Sales Rep"),
    (10, "Jo", "Noir", "6", 1, None),
    (11, "Kit", "Lund", "3", 1, "Sales Rep"),
]

CUSTOMERS = (
    "customerNumber", "customerName", "addressLine1", "country",
    "salesRepEmployeeNumber", "creditLimit",
), [
    (101, "Atelier Graphique", "1 Oak Lane", "France", 2, m("80000.00")),
    (102, "Bolt", "2 Elm Ln.", "USA", 2, m("80000.01")),
    (103, "Cog", "3 Planet Road", "USA", 2, m("90000.00")),
    (104, "Dyn", "4 Lnx Ave", "USA", 2, m("90000.00")),
    (105, "Eon", "5 Ash Lane", "USA", 2, None),
    (106, "Fox", "6 Main St", "USA", 3, m("100.00")),
    (107, "Gem", "7 Main St", "USA", 4, m("100.00")),
    (108, "Hana", "8 Main St", "Japan", 5, m("100.00")),
    (109, "Iwa", "9 Main St", "japan", 7, m("100.00")),
    (110, "Jin", "10 Main St", "Japan", None, m("100.00")),
    (111, "Kir", "11 Main St", "France", 8, m("100.00")),
    (112, "Lys", "12 Main St", "France", 8, m("100.00")),
    (113, "Mer", "13 Main St", "France", 9, m("100.00")),
]

PAYMENTS = ("customerNumber", "checkNumber", "paymentDate", "amount"), [
    (101, "A1", d("2004-11-15"), m("2999.99")),
    (101, "A2", d("2004-11-17"), m("10.00")),
    (102, "A3", d("2004-11-16"), m("3000.00")),
    (106, "B1", d("2005-01-01"), m("100000.01")),
    (106, "B2", d("2004-12-31"), m("120000.00")),
    (106, "B3", d("2005-02-01"), m("50000.00")),
    (107, "B4", d("2005-03-01"), m("15000.00")),
    (107, "B5", d("2005-03-02"), m("14999.99")),
    (107, "B6", d("2005-03-03"), None),
    (108, "C1", d("2005-12-31"), m("100000.00")),
    (109, "C2", d("2004-01-01"), m("500.00")),
    (110, "C3", d("2005-12-31"), m("150000.00")),
    (111, "A1", d("2004-02-01"), m("4000.00")),
    (113, "D1", None, m("5000.00")),
]

ORDERS = ("orderNumber", "orderDate", "status", "customerNumber"), [
    (1, d("2004-02-29"), "Shipped", 108),
    (2, d("2004-02-29"), "Shipped", 110),
    (3, d("2004-05-31"), "Shipped", 108),
    (4, d("2004-05-01"), "Cancelled", 109),
    (5, d("2004-06-01"), "Shipped", 109),
    (6, d("2004-05-10"), "Shipped", 101),
    (7, d("2005-05-10"), "Shipped", 101),
    (8, d("2005-12-01"), "On Hold", 101),
]

ORDERDETAILS = ("orderNumber", "productCode"), [
    (1, "P1"), (1, "P2"), (2, "P1"), (3, "P3"), (3, "P3"), (4, "P3"),
    (5, "P1"), (5, "P3"), (6, "P3"), (7, "P2"), (8, "P4"),
]

PRODUCTS = (
    "productCode", "productName", "productLine", "productDescription",
    "quantityInStock", "buyPrice",
), [
    ("P1", "Coupe", "Classic Cars", "Rubber Tires", 5, m("99.50")),
    ("P2", "Coupe", "Classic Cars", "Steel wheels", 0, m("10.00")),
    ("P3", "Glider", "Planes", "Spare tires", 7, m("99.50")),
    ("P4", "Tug", "Ships", "tires as fenders", 1, m("20.00")),
]

PRODUCTLINES = ("productLine", "textDescription"), [
    ("Classic Cars", "Post-war and vintage cars"),
    ("Planes", "Aircraft"),
    ("Ships", None),
]


def frame(spark: SparkSession, table: str, columns: tuple[str, ...], rows: list[tuple]):
    """A DataFrame with the table's full declared schema; absent columns NULL."""
    schema = SCHEMAS[table]
    index = {c: i for i, c in enumerate(columns)}
    full = [
        tuple(row[index[f.name]] if f.name in index else None for f in schema.fields)
        for row in rows
    ]
    return spark.createDataFrame(full, schema)


def edge_tables(spark: SparkSession, **overrides) -> SalesTables:
    """The hand-made database; ``overrides`` replace a table's (columns, rows)."""
    spec = {
        "offices": OFFICES,
        "productlines": PRODUCTLINES,
        "employees": EMPLOYEES,
        "customers": CUSTOMERS,
        "products": PRODUCTS,
        "customer_orders": ORDERS,
        "orderdetails": ORDERDETAILS,
        "payments": PAYMENTS,
    }
    spec.update(overrides)
    return SalesTables(
        **{name: frame(spark, name, cols, rows) for name, (cols, rows) in spec.items()}
    )
