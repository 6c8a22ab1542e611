"""Seeded random sales databases that hit every report's default parameters.

All rows are made up for the tests. Values cluster around the defaults:
countries and cities in several spellings, amounts on and next to each
threshold, dates on and next to each boundary, repeated rows and NULLs.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import SparkSession

from diecast.sources.schemas import SCHEMAS
from diecast.sources.tables import table_path

CITIES = ["San Francisco", "san francisco", "SAN FRANCISCO", "Tokyo", "tokyo", "Tōkyō",
          "NYC", "Albany", "Lyon", "São Paulo", "Sao Paulo", "Zürich"]
COUNTRIES = ["USA", "usa", "Usa", "Japan", "JAPAN", "japan", "Jápan", "France", None]
STATES = ["NY", "ny", "Ny", "CA", None]
TITLES = ["Sales Rep", "sales rep", "Sales Rep ", "SALES REP", "Sales Manager", "President", None]
NAMES = ["Ada", "ada", "Ádá", "Ben", "BEN", "de Vries", "De Vries", "O'Neil", "Sato", "Satō", None]
CUSTOMER_NAMES = ["Atelier graphique", "Atelier Graphique", "ATELIER GRAPHIQUE", "Atelier graphiqué",
                  "Atelier  graphique", "Bolt", "bolt", "Cog", "Hana", "hána"]
STREETS = ["1 Oak Lane", "2 Elm Ln.", "3 Planet Road", "4 Lnx Ave", "5 ash lane", "6 Main St",
           "7 LANE End", "8 ln. x", "9 Lañe", None]
LINES = ["Classic Cars", "classic cars", "Planes", "Ships", "Trains"]
LINE_TEXTS = ["Post-war and vintage cars", "VINTAGE planes", "Vintáge", "Modern", None]
DESCRIPTIONS = ["Rubber Tires", "tire", "tyres", "spare TIRES", "tirés", "wheels", None]
STATUSES = ["Shipped", "Cancelled", "On Hold", "shipped"]
AMOUNTS = ["100000.00", "100000.01", "99999.99", "3000.00", "2999.99", "50000.00", "50000.01",
           "15000.00", "14999.99", "10.00", "120000.00", None]
CREDITS = ["80000.00", "80000.01", "90000.00", "0.00", None]
DATES = ["2004-11-15", "2004-11-16", "2004-11-17", "2004-05-01", "2004-05-31", "2004-06-01",
         "2004-04-30", "2005-01-01", "2004-12-31", "2005-12-31", "2004-02-29", "2006-01-01"]


def _date(rng, allow_null=True):
    if allow_null and rng.random() < 0.05:
        return None
    return dt.date.fromisoformat(rng.choice(DATES))


def _money(rng, choices):
    v = rng.choice(choices)
    return None if v is None else Decimal(v)


def random_rows(seed: int) -> dict[str, list[tuple]]:
    """Rows per table, in each table's declared column order."""
    rng = random.Random(seed)
    offices = []
    for code in ["1", "2", "3", "4", "5", "6", "06", "7B", "8"]:
        offices.append((code, rng.choice(CITIES), "555", "addr", None, rng.choice(STATES),
                        rng.choice([c for c in COUNTRIES if c]), "000", "T"))
    codes = [o[0] for o in offices] + ["99"]
    employees = []
    for n in range(1, 46):
        employees.append((n, rng.choice(NAMES), rng.choice(NAMES), "x1", None,
                          rng.choice(codes), rng.choice([None, 1, 2, 3, 77]), rng.choice(TITLES)))
    customers = []
    for n in range(100, 180):
        rep = rng.choice([None] + list(range(1, 31)) + [55])
        customers.append((n, rng.choice(CUSTOMER_NAMES), "C", "F", "555", rng.choice(STREETS), None,
                          "City", None, None, rng.choice(COUNTRIES), rep, _money(rng, CREDITS)))
    lines = [(line, rng.choice(LINE_TEXTS), None, None) for line in ["Classic Cars", "Planes", "Ships", "Trains"]]
    products = []
    for n in range(1, 16):
        products.append((f"P{n}", rng.choice(["Coupe", "Glider"]), rng.choice(LINES), "1:18", None,
                         rng.choice(DESCRIPTIONS), rng.choice([None, 1, 5]),
                         rng.choice([Decimal("99.50"), Decimal("20.00"), Decimal("10.00")]), Decimal("1.00")))
    orders = []
    for n in range(1, 121):
        orders.append((n, _date(rng, allow_null=False), _date(rng, allow_null=False), None,
                       rng.choice(STATUSES), None, rng.choice(range(100, 185))))
    details = []
    for n in range(1, 121):
        # One product sits in most orders, as a best seller does.
        if rng.random() < 0.6:
            details.append((n, "P1", 1, Decimal("1.00"), 1))
    for _ in range(300):
        row = (rng.choice(range(1, 125)), f"P{rng.choice(range(1, 18))}", 1, Decimal("1.00"), 1)
        details.append(row)
        if rng.random() < 0.05:
            details.append(row)
    payments = []
    for n in range(250):
        row = (rng.choice(range(100, 185)), f"CHK{rng.choice(range(60))}", _date(rng),
               _money(rng, AMOUNTS))
        payments.append(row)
        if rng.random() < 0.05:
            payments.append(row)
    return {
        "offices": offices, "productlines": lines, "employees": employees,
        "customers": customers, "products": products, "customer_orders": orders,
        "orderdetails": details, "payments": payments,
    }


def write_random_tables(spark: SparkSession, seed: int, folder: str) -> str:
    """Write one random database as ``<folder>/<table>.parquet``; returns ``folder``."""
    for name, rows in random_rows(seed).items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder
