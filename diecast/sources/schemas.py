"""Declared columns, keys and references of the eight sales tables.

The nightly export may carry more columns than these; they pass through
untouched. The declared columns must be present with exactly these types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(10, 2)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


OFFICES = _struct(
    ("officeCode", StringType()),
    ("city", StringType()),
    ("phone", StringType()),
    ("addressLine1", StringType()),
    ("addressLine2", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("postalCode", StringType()),
    ("territory", StringType()),
)

PRODUCTLINES = _struct(
    ("productLine", StringType()),
    ("textDescription", StringType()),
    ("htmlDescription", StringType()),
    ("image", BinaryType()),
)

EMPLOYEES = _struct(
    ("employeeNumber", LongType()),
    ("lastName", StringType()),
    ("firstName", StringType()),
    ("extension", StringType()),
    ("email", StringType()),
    ("officeCode", StringType()),
    ("reportsTo", LongType()),
    ("jobTitle", StringType()),
)

CUSTOMERS = _struct(
    ("customerNumber", LongType()),
    ("customerName", StringType()),
    ("contactLastName", StringType()),
    ("contactFirstName", StringType()),
    ("phone", StringType()),
    ("addressLine1", StringType()),
    ("addressLine2", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postalCode", StringType()),
    ("country", StringType()),
    ("salesRepEmployeeNumber", LongType()),
    ("creditLimit", MONEY),
)

PRODUCTS = _struct(
    ("productCode", StringType()),
    ("productName", StringType()),
    ("productLine", StringType()),
    ("productScale", StringType()),
    ("productVendor", StringType()),
    ("productDescription", StringType()),
    ("quantityInStock", IntegerType()),
    ("buyPrice", MONEY),
    ("MSRP", MONEY),
)

CUSTOMER_ORDERS = _struct(
    ("orderNumber", LongType()),
    ("orderDate", DateType()),
    ("requiredDate", DateType()),
    ("shippedDate", DateType()),
    ("status", StringType()),
    ("comments", StringType()),
    ("customerNumber", LongType()),
)

ORDERDETAILS = _struct(
    ("orderNumber", LongType()),
    ("productCode", StringType()),
    ("quantityOrdered", IntegerType()),
    ("priceEach", MONEY),
    ("orderLineNumber", ShortType()),
)

PAYMENTS = _struct(
    ("customerNumber", LongType()),
    ("checkNumber", StringType()),
    ("paymentDate", DateType()),
    ("amount", MONEY),
)

# Table name -> declared schema, in the order the tables are listed in reports.
SCHEMAS: dict[str, StructType] = {
    "offices": OFFICES,
    "productlines": PRODUCTLINES,
    "employees": EMPLOYEES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "customer_orders": CUSTOMER_ORDERS,
    "orderdetails": ORDERDETAILS,
    "payments": PAYMENTS,
}

# Columns that identify a row of each table.
KEYS: dict[str, tuple[str, ...]] = {
    "offices": ("officeCode",),
    "productlines": ("productLine",),
    "employees": ("employeeNumber",),
    "customers": ("customerNumber",),
    "products": ("productCode",),
    "customer_orders": ("orderNumber",),
    "orderdetails": ("orderNumber", "productCode"),
    "payments": ("customerNumber", "checkNumber"),
}


@dataclass(frozen=True)
class Reference:
    """A many-to-one link: every non-null child value should name a parent row."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str

    @property
    def child(self) -> str:
        return f"{self.child_table}.{self.child_column}"

    @property
    def parent(self) -> str:
        return f"{self.parent_table}.{self.parent_column}"


# The eight many-to-one references every report joins along.
REFERENCES: tuple[Reference, ...] = (
    Reference("employees", "officeCode", "offices", "officeCode"),
    Reference("employees", "reportsTo", "employees", "employeeNumber"),
    Reference("customers", "salesRepEmployeeNumber", "employees", "employeeNumber"),
    Reference("payments", "customerNumber", "customers", "customerNumber"),
    Reference("customer_orders", "customerNumber", "customers", "customerNumber"),
    Reference("orderdetails", "orderNumber", "customer_orders", "orderNumber"),
    Reference("orderdetails", "productCode", "products", "productCode"),
    Reference("products", "productLine", "productlines", "productLine"),
)
