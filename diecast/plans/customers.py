"""Reports that look customers up by address, name or country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.functions.money import money
from diecast.functions.text import ci, text_contains, text_equals
from diecast.operators.relations import key_set, orders_with_line, staff
from diecast.sources.tables import SalesTables


def customers_by_street_and_credit(
    tables: SalesTables, a: str = "Lane", b: str = "Ln.", min_credit: float = 80000
) -> DataFrame:
    """Customers whose first address line holds ``a`` or ``b`` (plain,
    case- and accent-blind substrings) with a credit limit above
    ``min_credit``. Returns the customers rows unchanged."""
    customers = tables.customers
    street = text_contains("addressLine1", a) | text_contains("addressLine1", b)
    return customers.where(street & (F.col("creditLimit") > money(min_credit)))


def customer_rep_office(tables: SalesTables, customer: str = "Atelier graphique") -> DataFrame:
    """Sales rep and office city of each customer with the given name.

    Only the current rep counts; orders are not consulted. Customers without
    a rep, or whose rep or office is missing, give no row.

    Columns: office, first_name, last_name.
    """
    named = tables.customers.where(text_equals("customerName", customer)).select(
        F.col("salesRepEmployeeNumber").alias("employeeNumber")
    )
    return named.join(staff(tables), "employeeNumber").select(
        F.col("city").alias("office"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )


def product_line_buyers(
    tables: SalesTables, line: str = "Classic Cars", country: str = "Japan"
) -> DataFrame:
    """Customers of a country who ordered from a product line, with their rep.

    The country filter runs first and cuts the facts: only the orders of the
    country's customers, and only those orders' lines, are looked at for the
    product line. Membership at each step is a semi join on distinct keys,
    so no order line is multiplied by a join. Triples equal ignoring case
    and accents are one row, shown as their byte-least spelling.

    Columns: customerName, firstName, lastName.
    """
    local = tables.customers.where(text_equals("country", country)).select(
        "customerNumber",
        "customerName",
        F.col("salesRepEmployeeNumber").alias("employeeNumber"),
    )
    their_orders = tables.customer_orders.select("orderNumber", "customerNumber").join(
        key_set(local, "customerNumber"), "customerNumber", "left_semi"
    )
    buying = key_set(
        their_orders.join(
            orders_with_line(tables, line, among=their_orders), "orderNumber", "left_semi"
        ),
        "customerNumber",
    )
    triples = local.join(buying, "customerNumber", "left_semi").join(
        tables.employees.select("employeeNumber", "firstName", "lastName"), "employeeNumber"
    )
    least = F.min(F.struct("customerName", "firstName", "lastName")).alias("t")
    return (
        triples.groupBy(ci("customerName"), ci("firstName"), ci("lastName"))
        .agg(least)
        .select("t.customerName", "t.firstName", "t.lastName")
    )
